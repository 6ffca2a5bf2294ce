"""Call a language model on a DataFrame of prompts, caching replies to avoid repeat charges."""

from __future__ import annotations

import math
from collections.abc import Callable
from http.client import HTTPException

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, crc32, lit, max_by, sha2, struct, udf

from boxtally.functions.columns import utc_now
from boxtally.scaling import salted_join, written_out
from boxtally.sources.warehouse import Warehouse

MODEL_CALLS_TABLE = "model_calls"


def call_model(
    prompts: DataFrame,
    model: Callable[[str], str] | None,
    warehouse: Warehouse,
    concurrent_calls: int,
    calls_per_task: int = 50,
) -> DataFrame:
    """Call the model for each ``prompt`` and add ``reply_text``, ``replied_at`` and ``error``.

    Results are cached in ``model_calls``, keyed by a hash of the prompt and model name, and only
    prompts without a cached reply are sent. Calls run in batches of ``concurrent_calls`` small
    tasks. Each batch is written before the next starts, so a task failure or crash repeats only
    a few calls.
    """
    if model is None:
        return prompts.selectExpr(
            "*",
            "string(NULL) AS reply_text",
            "NULL::timestamp_ntz AS replied_at",
            "'no_model' AS error",
        )

    @udf("reply_text string, error string", useArrow=True)
    def fetch_reply(prompt):
        try:
            return model(prompt), None
        except (OSError, HTTPException, LookupError, ValueError) as error:
            return None, f"{type(error).__name__}: {error}"

    hash_input = concat_ws("\n", lit(getattr(model, "model", "")), "prompt")
    hashed = prompts.withColumn("prompt_hash", sha2(hash_input, 256))
    pending = hashed.select("prompt_hash", "prompt").distinct()
    if warehouse.exists(MODEL_CALLS_TABLE):
        cached_replies = warehouse.read(MODEL_CALLS_TABLE).filter("error IS NULL")
        pending = pending.join(cached_replies, "prompt_hash", "anti")
    pending = written_out(
        pending.withColumn("draw", crc32("prompt_hash") / 2**32).orderBy("draw")
    )
    num_batches = max(
        math.ceil(pending.count() / (concurrent_calls * calls_per_task)), 1
    )
    for i in range(num_batches):
        in_batch = (col("draw") >= i / num_batches) & (
            col("draw") < (i + 1) / num_batches
        )
        batch = pending.filter(in_batch).repartition(concurrent_calls)
        responses = batch.withColumn(
            "answer", fetch_reply.asNondeterministic()("prompt")
        )
        timestamped = responses.select(
            "prompt_hash", "answer.*", utc_now().alias("replied_at")
        )
        warehouse.append(MODEL_CALLS_TABLE, timestamped)

    latest = max_by(struct("reply_text", "replied_at", "error"), "replied_at").alias(
        "last"
    )
    latest_responses = (
        warehouse.read(MODEL_CALLS_TABLE).groupBy("prompt_hash").agg(latest)
    )
    joined = salted_join(
        hashed, latest_responses, ["prompt_hash"], spread_by="aggregate_name"
    )
    return joined.select(*prompts.columns, "last.*")
