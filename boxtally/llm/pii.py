"""PII detection: regex patterns find the high-confidence cases, and a trained tagger adds more."""

import random
import re
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform, xxhash64

from boxtally.llm.batches import map_texts, sanitize_text
from boxtally.llm.pii_patterns import Span, sort_spans, find_pattern_spans
from boxtally.llm.span_tagger import EXAMPLE_CHARS, Example, SpanTagger
from boxtally.scaling import written_out

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_DETECTED_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, learned: boolean>>"
)
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}

# Regex substitutions that produce alternative formats of each PII kind. Training applies them to
# some of the labelled spans, so that the tagger generalises beyond the patterns.
AUGMENTATION_RULES = {
    "email": (
        ("@", "[at]"),
        ("@", " (at) "),
        (r"\.?[0-9]+", ""),
        (r"@[^.]+\.(?=.+\.)", "@"),
    ),
    "ip": ((r"\.", "[.]"),),
    "card": ((r"([0-9]{4})(?=[0-9])", r"\1 "), (r"([0-9]{4})(?=[0-9])", r"\1-")),
    "phone": (
        (r"^\+[0-9]+ ", ""),
        (r"^\+[0-9]+ \(([0-9]+)\) ", r"\1-"),
        (r"[ ().-]+", " "),
    ),
}

# Number formats used as negative training examples. The tagger treats all digits as one symbol.
NON_PII_NUMBER_FORMATS = (
    *(
        "0",
        "00",
        "000",
        "0000",
        "000000",
        "00000000",
        "(0000)",
        "0000-0000",
        "+00",
        "00%",
    ),
    *(
        "0.0",
        "00.00",
        "0.00.0",
        "$0,000.00",
        "00:00",
        "0000-00-00",
        "00/00/0000",
        "00.00.0000",
    ),
)

_NON_PROSE_PATTERN = re.compile(r"[0-9@+=/]+")
_EXAMPLES_PER_DOCUMENT = 16


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of PII pattern matches, as weak labels for unlabelled documents.

    Card checksums are not validated, because the tagger could not learn them. As a result, it also
    detects card numbers with a mistyped digit.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        spans = [
            find_pattern_spans(text, check_cards=False) for text in texts.to_pylist()
        ]
        return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn("spans", map_texts(label_batch, _SPANS_SCHEMA))


def fit_pii_tagger(
    labelled_df: DataFrame,
    *,
    max_examples: int = 6000,
    hidden: int = 8,
    steps: int = 400,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on ``text`` and its ``spans`` of ``kind``, ``start`` and ``end``.

    Executors extract short examples in three categories: around spans, around other digits and
    symbols, and at random positions. Training uses a hash-based sample of at most ``max_examples``,
    a third per category. Kinds may have any name. Null and empty spans are ignored, and a tagger
    trained without any spans detects nothing.
    """
    example_schema = pa.schema(
        {
            "sort": pa.int32(),
            "text": pa.string(),
            "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        }
    )

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(example_schema.names, example))
                for text, spans in zip(batch["text"], batch["spans"])
                for example in _generate_examples(
                    text.as_py(), [Span(**s) for s in spans.as_py() or ()]
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, example_schema)

    valid_spans = F.filter(
        "spans", lambda s: s.kind.isNotNull() & (s.start >= 0) & (s.start < s.end)
    )
    projected_spans = transform(
        valid_spans, lambda s: struct(*(s[name].alias(name) for name in Span._fields))
    )
    texts_df = labelled_df.select(
        sanitize_text().alias("text"), projected_spans.alias("spans")
    )
    examples_df = written_out(
        texts_df.mapInArrow(
            extract_examples, f"sort int, text string, spans {_SPANS_SCHEMA}"
        )
    )
    shuffled_df = examples_df.orderBy(xxhash64(lit(seed), "text", "spans"))
    training_examples = [
        (row.text, [Span(*span) for span in row.spans])
        for category in range(3)
        for row in shuffled_df.filter(col("sort") == category).take(max_examples // 3)
    ]
    return SpanTagger.fit(training_examples, hidden=hidden, steps=steps, seed=seed)


def _generate_examples(
    text: str, spans: list[Span]
) -> Iterator[tuple[int, str, Sequence[Span]]]:
    """Yield (category, text, spans) training examples, deterministically for each document."""
    rng = random.Random(text)
    for span in rng.sample(spans, min(len(spans), _EXAMPLES_PER_DOCUMENT)):
        yield 0, *_crop_example(text, spans, span.start, span.end, rng)
        for pattern, replacement in AUGMENTATION_RULES.get(span.kind, ()):
            variant = re.sub(pattern, replacement, text[span.start : span.end])
            shift = len(variant) - (span.end - span.start)
            shifted_spans = [
                Span(
                    kind,
                    start + shift * (start >= span.end),
                    end + shift * (end >= span.end),
                )
                for kind, start, end in spans
            ]
            augmented_text = text[: span.start] + variant + text[span.end :]
            yield 0, *_crop_example(
                augmented_text, shifted_spans, span.start, span.end + shift, rng
            )
    for match in islice(_NON_PROSE_PATTERN.finditer(text), _EXAMPLES_PER_DOCUMENT):
        if not any(span.start <= match.start() < span.end for span in spans):
            yield 1, *_crop_example(text, spans, *match.span(), rng)
    random_offset = rng.randrange(len(text) + 1)
    crop_text, crop_spans = _crop_example(
        text, spans, random_offset, random_offset, rng
    )
    if not crop_spans and rng.random() < 0.5:
        head, tail = (
            crop_text[: (split_at := rng.randint(0, len(crop_text)))],
            crop_text[split_at:],
        )
        crop_text = f"{head} {rng.choice(NON_PII_NUMBER_FORMATS)} {tail}"[
            :EXAMPLE_CHARS
        ]
    yield 2, crop_text, crop_spans


def _crop_example(
    text: str, spans: list[Span], start: int, end: int, rng: random.Random
) -> Example:
    """Crop an example with the range from ``start`` to ``end`` at a random position in it."""
    crop_start = max(rng.randint(*sorted((start, end - EXAMPLE_CHARS))), 0)
    crop_end = crop_start + EXAMPLE_CHARS
    overlapping = (
        span for span in spans if span.start < crop_end and span.end > crop_start
    )
    return text[crop_start:crop_end], [
        Span(kind, start - crop_start, end - crop_start)
        for kind, start, end in overlapping
    ]


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add the PII ``spans`` found in the full ``text``, ordered by position, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``learned``
    flag. All matches from ``find_pattern_spans`` are included. Tagger spans that overlap none of
    them are added with ``learned`` set to true.

    A null or empty text has no spans. All rows and other columns are preserved, including
    duplicates and nulls, but an existing ``spans`` column is overwritten.
    """

    def detect_spans(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        spans = [
            _merge_spans(text, tagger_spans)
            for text, tagger_spans in zip(texts, tagger.find(texts))
        ]
        return pa.array(
            spans, pa.list_(pa.struct({**_SPAN_FIELDS, "learned": pa.bool_()}))
        )

    return docs.withColumn("spans", map_texts(detect_spans, _DETECTED_SPANS_SCHEMA))


def _merge_spans(
    text: str, tagger_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    learned_spans = {
        span for span in tagger_spans if not covered[span.start : span.end].any()
    }
    return [
        (*span, span in learned_spans)
        for span in sort_spans([*pattern_spans, *learned_spans])
    ]
