"""Client for a hosted language model behind a chat-completions endpoint."""

from __future__ import annotations

import json
import os
import time
from dataclasses import dataclass
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError


@dataclass(frozen=True)
class ChatModel:
    """A callable client that sends a prompt and returns the model's reply.

    ``key_variable`` names the executor environment variable that holds the API key, so the key
    itself never appears in a query plan or log.
    """

    url: str
    model: str
    key_variable: str | None = None
    max_tokens: int = 4000
    timeout_seconds: float = 120
    attempts: int = 3

    def __call__(self, prompt: str) -> str:
        """Send the prompt, retrying connection errors, 429s and 5xxs with exponential backoff."""
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(prompt)
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                ):
                    raise
                time.sleep(2**attempt)
        return self._ask(prompt)

    def _ask(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        http_request = request.Request(self.url, json.dumps(body).encode(), headers)
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
