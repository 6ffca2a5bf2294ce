"""Corpus-wide removal of near-duplicate lines using an exact set similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008) with the bitmap filter of Sandes, Teodoro and Melo
(2020). All filters are lossless, and the implementation uses only built-in column functions.

1. Convert each line to a set of words, sorted rarest first. Deduplicate identical sets, keeping
   the first line.
2. Index only the words in each set's short prefix, since similar sets must share one of them. A
   semi-join on those words finds the candidates: sets that pass all filters against another set.
3. Number only the candidates in corpus order and fetch their full token sets. Compare each with
   its neighbours in the index first, which resolves large clusters of near-duplicates in linear
   time. Compare the unmatched lines with all of their candidates.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from boxtally.functions.columns import evaluate_once
from boxtally.llm.corpus import (
    PassthroughColumns,
    threshold_to_fraction,
    build_row_key,
    is_blank,
    split_line,
)
from boxtally.scaling import (
    ROW_BYTES,
    broadcast_if_fits,
    cached,
    fits_broadcast,
    get_shuffle_partitions,
    written_out,
)

# A token is a word hash with its frequency level in the high bits, so the rarest words sort first.
_HASH_BITS = 56
_LEVEL_BITS = 64 - _HASH_BITS
_LEVELS_PER_DOUBLING = 2

# Pack 2 ** 4 counters per row to keep the count table small enough for the CPU cache.
_PAGE_BITS = 4

# Words that occur in 2 ** 14 or more lines are potential hot keys, too large for a single task.
_CROWDED_TOKEN = (14 * _LEVELS_PER_DOUBLING) << _HASH_BITS

# Number of rare words that a candidate pair must share. Prefixes are extended accordingly.
_SHARED_WORDS = 3

# Number of preceding postings with the same token and size to check for a fast-path match.
_LOOK_BACK = 6

# Lower bound on the size of the symmetric difference: each token in only one set flips one bit.
_DIFFERING_BITS = (
    "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
)


class _TokenFrequencies(NamedTuple):
    levels: DataFrame
    slot_bits: int


def dedup_lines(
    docs: DataFrame, *, threshold: float = 0.8, frequency_slots: int = 1 << 20
) -> DataFrame:
    """Remove from ``text`` each near-duplicate of an earlier line, even if that line is removed.

    Two lines are near-duplicates if the Jaccard similarity of their word sets is at least
    ``threshold``. Words are compared case-sensitively by 56-bit hash. Lines are ordered by
    ``doc_id``, then by line number. ``frequency_slots`` is the size of the word frequency table,
    rounded up to a power of two of at least 4096; it only affects performance.

    Returns every input row with its other columns, plus ``n_lines`` and ``n_removed``, which count
    non-blank lines and overwrite input columns of the same name. Blank lines are preserved, so null
    and empty texts are unchanged. Lines are compared in full regardless of length. Null ids sort
    last, and texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Empty input produces empty output.
    """
    similarity = threshold_to_fraction(threshold)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = passthrough.frame.withColumn(
        "document", build_row_key("doc_id", "text")
    )
    texts = keyed_docs.select("document", "text")

    slot_bits = max((frequency_slots - 1).bit_length(), _LEVEL_BITS + _PAGE_BITS)
    # Splitting is the most expensive step, so cache it for both counting and ordering the words.
    with cached(
        _hash_line_words(_explode_lines(texts)), StorageLevel.DISK_ONLY
    ) as lines:
        frequencies = _TokenFrequencies(
            _build_frequency_table(lines, slot_bits), slot_bits
        )
        token_sets = written_out(
            _deduplicate_token_sets(lines, frequencies, similarity)
        )
    candidate_lines = written_out(_find_candidate_lines(token_sets, similarity))
    candidates = written_out(_fetch_tokens(texts, candidate_lines, frequencies))

    postings = _build_salted_postings(candidates, similarity)
    neighbour_matches = written_out(
        _verify_pairs(
            _find_neighbour_pairs(postings, similarity), candidates, similarity
        )
    )
    unmatched = postings.join(neighbour_matches, "line", "left_anti")
    matched = neighbour_matches.union(
        _verify_pairs(
            _find_candidate_pairs(unmatched, postings, similarity),
            candidates,
            similarity,
        )
    )
    removed = candidate_lines.join(matched, "line", "left_semi")
    retained = written_out(_collect_retained_lines(token_sets, removed))
    return passthrough.restore(
        _rebuild_texts(keyed_docs, _broadcast_if_small(retained)),
        "n_lines",
        "n_removed",
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into ``line_text`` rows, keyed by a ``line`` struct (document, line number)."""
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "part")
    )
    return lines.select(struct("document", "line_no"), "part").toDF("line", "line_text")


def _hash_line_words(lines: DataFrame) -> DataFrame:
    """Return each ``line`` with the distinct ``hashes`` of the words in its ``line_text``."""
    # Inputs to a higher-order function also run without codegen, so drop duplicates and empty
    # strings after the transform.
    hashes = array_distinct(
        transform(split_line("line_text"), lambda word: xxhash64(word))
    )
    return lines.select("line", array_remove(hashes, xxhash64(lit(""))).alias("hashes"))


def _build_frequency_table(lines: DataFrame, slot_bits: int) -> DataFrame:
    """Build a single-row lookup table containing an array with one XOR mask per hash slot.

    Each mask replaces the top byte of a word hash with the log-scaled count of its slot.

    The join is exact under any fixed word order. A fixed-size table can be sent to every task,
    which avoids shuffling every word in the corpus to join it with its count and back again.
    """
    slot = _slot_index(col("word"), slot_bits)
    page_size = 1 << _PAGE_BITS
    word_slots = lines.select(explode("hashes").alias("word")).select(
        shiftright(slot, _PAGE_BITS).alias("page"),
        slot.bitwiseAND(page_size - 1).alias("place"),
    )
    counts = (
        F.sum((col("place") == offset).cast("double")) for offset in range(page_size)
    )
    page_counts = word_slots.groupBy("page").agg(array(*counts).alias("counts"))
    all_pages = lines.sparkSession.range(1 << slot_bits - _PAGE_BITS).toDF("page")
    top_byte = shiftright("page", slot_bits - _PAGE_BITS - _LEVEL_BITS)

    def build_xor_mask(offset: int) -> Column:
        level = floor(
            log2(zeroifnull(col("counts")[offset]) + 1) * _LEVELS_PER_DOUBLING
        )
        return shiftleft(level.bitwiseXOR(top_byte), _HASH_BITS)

    levels = array(*map(build_xor_mask, range(page_size)))
    pages = all_pages.join(page_counts, "page", "left").withColumn("levels", levels)
    return written_out(
        pages.agg(flatten(_collect_ordered("levels", by="page")).alias("levels"))
    )


def _slot_index(word_hash: Column, slot_bits: int) -> Column:
    return shiftrightunsigned(word_hash, 64 - slot_bits)


def _collect_ordered(value_col: str, by: str) -> Column:
    return sort_array(collect_list(struct(by, value_col)))[value_col]


def _build_token_sets(lines: DataFrame, frequencies: _TokenFrequencies) -> DataFrame:
    """Return each ``line`` with its sorted ``tokens``, their count and a 128-bit parity bitmap."""

    def to_token(word_hash: Column) -> Column:
        # Levels are never null, but Spark only uses a primitive sort for non-nullable elements.
        level = coalesce(
            col("levels")[_slot_index(word_hash, frequencies.slot_bits)], lit(0)
        )
        return level.bitwiseXOR(word_hash)

    tokens = sort_array(transform("hashes", to_token))
    # Split the hashes by sign around a zero sentinel, so only one bitmap lambda processes each.
    sorted_hashes = sort_array(concat("hashes", array(lit(0).cast("long"))))
    zero_position = array_position("signed", 0)
    hashes_by_sign = evaluate_once(
        negative=F.slice("signed", 1, zero_position - 1),
        positive=F.slice("signed", zero_position + 1, size("signed")),
    )
    # The table is referenced only once, so Spark inlines the subquery and never copies it per row.
    return (
        lines.withColumn("signed", sorted_hashes)
        .select("line", "hashes", hashes_by_sign)
        .withColumn("levels", frequencies.levels.scalar())
        .select(
            "line",
            tokens.alias("tokens"),
            size("hashes").cast("long").alias("size"),
            _parity_bitmap("negative").alias("low_bits"),
            _parity_bitmap("positive").alias("high_bits"),
        )
    )


def _parity_bitmap(hashes_col: str) -> Column:
    """Compute the 64-bit parity bitmap of ``hashes_col``.

    Lambdas run without codegen, so looking up a mask is faster than shifting.
    """
    masks = ", ".join(f"shiftleft(1L, {bit})" for bit in range(64))
    return expr(
        f"aggregate({hashes_col}, 0L, (bits, word) -> bits ^ array({masks})[word & 63L])"
    )


def _prefix_tokens(similarity: Fraction, min_overlap: int = 1) -> Column:
    """Return the prefix covering the first ``min_overlap`` tokens shared with any similar set."""
    max_missing = expr(
        f"size * {(1 - similarity).numerator} DIV {(1 - similarity).denominator}"
    )
    return F.slice("tokens", 1, max_missing + min_overlap)


def _deduplicate_token_sets(
    lines: DataFrame, frequencies: _TokenFrequencies, similarity: Fraction
) -> DataFrame:
    """Return one row per distinct word set, with its ``first`` line and the filter columns."""
    return (
        _build_token_sets(lines.filter(size("hashes") > 0), frequencies)
        .withColumns(
            {"fingerprint": xxhash64("tokens"), "prefix": _prefix_tokens(similarity)}
        )
        .groupBy("fingerprint", "size", "low_bits", "high_bits", "prefix")
        .agg(F.min("line").alias("first"))
        .drop("fingerprint")
        .withColumn("crowded", element_at("prefix", -1) >= _CROWDED_TOKEN)
        .withColumn("set_id", monotonically_increasing_id())
    )


def _passes_filters(similarity: Fraction, min_overlap: int = 1) -> Column:
    """Apply the bitmap, length and positional filters to postings ``a`` and ``b``.

    They pass if their token could be among the first ``min_overlap`` that a similar pair shares.
    """
    total_size = col("a.size") + col("b.size")
    num = similarity.numerator
    denom = similarity.denominator
    bitmap_filter = expr(_DIFFERING_BITS) * (denom + num) <= total_size * (denom - num)
    length_filter = (
        least("a.size", "b.size") * denom >= greatest("a.size", "b.size") * num
    )
    max_overlap = expr("least(a.size - a.position, b.size - b.position)") + (
        min_overlap - 1
    )
    positional_filter = max_overlap * (denom + num) >= total_size * num
    return (
        _passes_coarse_bitmap_filter(similarity)
        & bitmap_filter
        & length_filter
        & positional_filter
    )


def _passes_coarse_bitmap_filter(similarity: Fraction) -> Column:
    """Apply a looser bitmap filter that rejects most pairs before any overflow-checked arithmetic.

    Similar sets differ in at most ``size * (1 - similarity) / similarity`` tokens. That factor is
    rounded up to a power of two.
    """
    if not Fraction(1, 2) <= similarity < 1:
        return lit(True)
    max_diff = shiftright("a.size", int(similarity / (1 - similarity)).bit_length() - 1)
    low_diff, high_diff = (
        expr(f"bit_count(a.{half} ^ b.{half})") for half in ("low_bits", "high_bits")
    )
    return (low_diff <= max_diff) & (high_diff <= max_diff)


def _find_candidate_lines(token_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the ``first`` line of each set that may be similar to another.

    Sets with a hot token in their prefix are always included. ``line`` numbers the results in
    corpus order, so that later steps can sort and join on a single long.
    """
    # With no null filter or column reordering, both sides of the self-join reuse one shuffle.
    postings = token_sets.fillna(0).select(
        "size",
        "low_bits",
        "high_bits",
        "set_id",
        posexplode("prefix").alias("position", "token"),
    )
    rare_postings = postings.filter(col("token") < _CROWDED_TOKEN)
    join_condition = expr("a.token = b.token") & _passes_filters(similarity)
    matched = rare_postings.alias("a").join(
        rare_postings.alias("b"),
        join_condition & expr("a.set_id != b.set_id"),
        "left_semi",
    )
    set_ids = matched.select("set_id").union(
        token_sets.filter("crowded").select("set_id")
    )
    set_ids = written_out(set_ids.distinct())
    candidates = token_sets.join(
        broadcast_if_fits(set_ids, set_ids.count()), "set_id", "left_semi"
    )
    sorted_lines = candidates.select("first").orderBy("first")
    return sorted_lines.withColumn("line", monotonically_increasing_id())


def _fetch_tokens(
    texts: DataFrame, candidate_lines: DataFrame, frequencies: _TokenFrequencies
) -> DataFrame:
    """Rebuild the full token sets of ``candidate_lines`` from the source texts."""
    by_document = candidate_lines.groupBy("first.document").agg(
        collect_list(struct("line", "first.line_no")).alias("wanted")
    )
    lines = (
        _with_lines(
            texts.join(
                broadcast_if_fits(by_document, candidate_lines.count()), "document"
            )
        )
        .select(
            inline(arrays_zip("wanted.line", _select_lines_at(col("wanted.line_no"))))
        )
        .toDF("line", "line_text")
        .distinct()
    )
    return _build_token_sets(_hash_line_words(lines), frequencies)


def _with_lines(docs: DataFrame) -> DataFrame:
    """Add ``lines`` via a generator, so that Spark does not re-split the text for every line."""
    return docs.withColumn("lines", explode(array(split("text", "\n"))))


def _select_lines_at(indices: Column) -> Column:
    return transform(indices, lambda index: get("lines", index))


def _build_salted_postings(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Explode extended prefixes into postings, salting hot tokens across all shuffle partitions."""
    offsets = {"previous": -1, "second": 1, "third": 2}
    postings = (
        candidates.withColumn("prefix", _prefix_tokens(similarity, _SHARED_WORDS))
        .select("*", posexplode("prefix").alias("position", "token"))
        .withColumns(
            {
                name: get("prefix", col("position") + offset)
                for name, offset in offsets.items()
            }
        )
        .drop("tokens", "prefix")
    )
    n_salts = when(
        col("token") >= _CROWDED_TOKEN, get_shuffle_partitions(candidates)
    ).otherwise(1)
    return postings.withColumns(
        {"salts": n_salts, "salt": pmod(F.hash("line"), n_salts)}
    )


def _find_neighbour_pairs(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each line with its likeliest match among the few preceding postings of its tokens."""
    posting = struct("line", "size", "low_bits", "high_bits", "position")
    token_window = Window.partitionBy("token", "salt").orderBy("line")
    size_window = Window.partitionBy("token", "salt", "size").orderBy("line")
    same_size_lags = (
        lag("a", offset + 1).over(size_window) for offset in range(_LOOK_BACK)
    )
    # Skip postings beyond the short prefix, which the positional filter would reject anyway.
    prefix_bound = col("size") * (1 - similarity).numerator
    return (
        postings.filter(
            col("position").cast("long") * (1 - similarity).denominator <= prefix_bound
        )
        .withColumn("a", posting)
        .withColumn("before", lag("a").over(token_window))
        .select("a", array("before", *same_size_lags).alias("near"))
        .select("a", explode("near").alias("b"))
        .filter(_passes_filters(similarity))
        .groupBy("a.line")
        .agg(min_by("b.line", expr(_DIFFERING_BITS)).alias("earlier"))
    )


def _find_candidate_pairs(
    unmatched: DataFrame, postings: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair each line in ``unmatched`` with every ``earlier`` line that passes the filters.

    A run of consecutive shared tokens joins only on its first token, and that row counts for up to
    three tokens of the run.
    """
    replicated = unmatched.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    join_condition = expr(
        "a.token = b.token AND a.salt = b.salt AND (a.previous = b.previous) IS NOT TRUE"
    )
    run_length = expr("if(a.second = b.second, if(a.third = b.third, 3, 2), 1)")
    pairs = replicated.alias("a").join(
        postings.alias("b"),
        join_condition
        & _passes_filters(similarity, _SHARED_WORDS)
        & expr("b.line < a.line"),
    )
    total_size = col("a.size") + col("b.size")
    return (
        pairs.groupBy(
            "a.line", col("b.line").alias("earlier"), total_size.alias("sizes")
        )
        .agg(F.sum(run_length).alias("common"))
        .filter((col("common") >= _SHARED_WORDS) | _meets_jaccard_threshold(similarity))
        .select("line", "earlier")
    )


def _meets_jaccard_threshold(similarity: Fraction) -> Column:
    """Check the Jaccard threshold, given the overlap ``common`` and the summed set ``sizes``."""
    union = col("sizes") - col("common")
    return col("common") * similarity.denominator >= union * similarity.numerator


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the ``line`` of each pair whose full token sets meet the Jaccard threshold."""
    # Renaming the columns on one side would prevent the two joins from reusing a shuffle.
    tokens = candidates.select("line", "tokens")
    return (
        pairs.withColumnRenamed("line", "later")
        .join(tokens.alias("b"), expr("earlier = b.line"))
        .join(tokens.alias("a"), expr("later = a.line"))
        .select(
            col("later").alias("line"),
            size(array_intersect("a.tokens", "b.tokens")).cast("long").alias("common"),
            (size("a.tokens") + size("b.tokens")).alias("sizes"),
        )
        .filter(_meets_jaccard_threshold(similarity))
        .select("line")
    )


def _collect_retained_lines(token_sets: DataFrame, removed: DataFrame) -> DataFrame:
    """Collect per document the ``line_nos`` that are the first of their set and not ``removed``."""
    first_line_no = col("first.line_no").alias("line_no")
    removed_line_no = col("first.line_no").alias("removed_no")
    lines = token_sets.select("first.document.*", first_line_no).unionByName(
        removed.select("first.document.*", removed_line_no), allowMissingColumns=True
    )
    retained = array_except(collect_list("line_no"), collect_list("removed_no"))
    # A document's lines are spread across all files, so map-side aggregation would save nothing.
    # Grouping sorts the rows, which is much faster with a flat key whose first column is numeric.
    key_cols = ["id", "content", "unnamed"]
    grouped = (
        lines.repartition(*key_cols).groupBy(*key_cols).agg(retained.alias("line_nos"))
    )
    return grouped.select(
        struct("unnamed", "id", "content").alias("document"), "line_nos"
    )


def _broadcast_if_small(retained: DataFrame) -> DataFrame:
    """Broadcast the line numbers if they fit the limit. Otherwise the join shuffles the texts."""
    n_bytes = retained.select(
        F.sum(size("line_nos").cast("long") * 4 + ROW_BYTES)
    ).first()[0]
    return (
        broadcast(retained)
        if fits_broadcast(retained.sparkSession, n_bytes or 0)
        else retained
    )


def _rebuild_texts(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``retained``."""
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(is_blank(line), i))
    )
    indices = sort_array(concat("line_nos", "blank"))
    n_lines = coalesce(size("lines") - size("blank"), lit(0)).cast("long")
    return (
        _with_lines(docs.join(retained, "document", "left"))
        .withColumns(
            {"line_nos": coalesce("line_nos", array()), "blank": blank_indices}
        )
        .withColumns(
            {
                "text": array_join(_select_lines_at(indices), "\n"),
                "n_lines": n_lines,
                "n_removed": n_lines - size("line_nos"),
            }
        )
    )
