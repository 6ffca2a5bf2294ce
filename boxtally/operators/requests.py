"""Process requests for one aggregate on one date, for all banks or for a list of banks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from boxtally.functions import notation
from boxtally.functions.columns import money_sum, sorted_distinct
from boxtally.operators.definitions import filter_by_name
from boxtally.operators.groups import BankGroups
from boxtally.operators.mapping import BoxMapping
from boxtally.operators.terms import extract_reference_terms, with_computable
from boxtally.operators.totals import (
    TOTAL_KEYS,
    Totals,
    filter_reporting_date,
    get_reporting_dates,
)
from boxtally.scaling import (
    ROW_BYTES,
    checkpoint_to_shared_folder,
    fits_broadcast,
    skew_safe_join,
    written_out,
)


def serve_run_requests(
    requests: DataFrame,
    definitions: DataFrame,
    positions: DataFrame,
    mapping: BoxMapping,
    groups: BankGroups,
) -> DataFrame:
    """Return one row per request with its ``status`` and, if that is ``ok``, the sum's value.

    Requests are deduplicated on ``question``, a hash of the aggregate name, date and set of banks,
    so each distinct combination is evaluated once.
    """
    request_json = to_json(struct("aggregate_name", "reporting_date", "bank_list"))
    keyed_requests = requests.withColumn(
        "bank_list", sorted_distinct(array_compact("bank_list"))
    )
    keyed_requests = keyed_requests.withColumn(
        "question", unhex(sha2(request_json, 256))
    )
    is_plain_sum = notation.is_summation("equation") & notation.has_only_references(
        "equation"
    )
    requested_defs = with_computable(
        filter_by_name(definitions, requests), mapping, groups, is_plain_sum
    )
    status = (
        when(col("computable").isNull(), "unknown_aggregate")
        .when(~col("computable"), "not_plain_sum")
        .when(col("reporting_date").isNull(), "no_date")
        .otherwise("ok")
    )
    unique_requests = skew_safe_join(
        keyed_requests.select(
            "question", "aggregate_name", "reporting_date", "bank_list"
        ).distinct(),
        requested_defs.select("aggregate_name", "equation", "computable"),
        ["aggregate_name"],
        spread_by="question",
        how="left",
    )
    unique_requests = checkpoint_to_shared_folder(
        unique_requests.withColumn("status", status)
    )
    values = _evaluate_requests(
        unique_requests.filter("status = 'ok'"), positions, mapping, groups
    )
    results = unique_requests.select("question", "status").join(
        values, "question", "left"
    )
    return skew_safe_join(
        keyed_requests, results, ["question"], spread_by="request_id"
    ).select(
        "request_id", "aggregate_name", "reporting_date", "status", "aggregate_result"
    )


def _evaluate_requests(
    requests: DataFrame, positions: DataFrame, mapping: BoxMapping, groups: BankGroups
) -> DataFrame:
    """Evaluate each distinct request from the totals for all banks or for its listed banks."""
    dates = get_reporting_dates(requests)
    terms = extract_reference_terms(requests, "question", "reporting_date", "bank_list")
    tagged_positions = mapping.tag(filter_reporting_date(positions, *dates))
    subtotals = written_out(_compute_subtotals(tagged_positions, terms, groups))

    totals_df = subtotals.groupBy(*TOTAL_KEYS).agg(F.sum("total").alias("total"))
    totals = Totals(totals_df, mapping, groups, dates)
    all_bank_terms = totals.attach(terms.filter("bank_list IS NULL"))

    bank_subtotals = subtotals.withColumnRenamed("bank_group", "total_group")
    listed_bank_terms = (
        terms.withColumn("listed_bank", explode("bank_list"))
        .join(bank_subtotals, ["box_code", "reporting_date", "listed_bank"])
        .filter("bank_group <=> total_group")
    )
    return (
        all_bank_terms.select("question", "total")
        .union(listed_bank_terms.select("question", "total"))
        .groupBy("question")
        .agg(money_sum("total").alias("aggregate_result"))
    )


def _compute_subtotals(
    tagged_positions: DataFrame, terms: DataFrame, groups: BankGroups
) -> DataFrame:
    """Compute the totals per box, date and group required by ``terms``, split by ``listed_bank``.

    A bank gets its own subtotal only for the dates and boxes it is listed for. Everything else is
    aggregated under a null ``listed_bank``, so one pass covers terms with and without a bank list.
    """
    needs_bank = expr(
        "bool_or(bank_group IS NOT NULL OR bank_list IS NOT NULL) AS needs_bank"
    )
    requested_keys = checkpoint_to_shared_folder(
        terms.groupBy(*TOTAL_KEYS).agg(needs_bank)
    )
    # There are at most boxes x groups x dates keys, regardless of the number of requests and banks.
    can_broadcast = fits_broadcast(
        terms.sparkSession, requested_keys.count() * ROW_BYTES
    )
    if can_broadcast:
        tagged_positions = _filter_requested_positions(tagged_positions, requested_keys)
    bank_totals = tagged_positions.groupBy("box_code", "reporting_date", "bank").agg(
        F.sum("position_value").alias("total")
    )
    listed_bank_terms = terms.withColumn("bank", explode("bank_list"))
    requests_by_bank = listed_bank_terms.groupBy("bank").agg(
        collect_set("reporting_date").alias("dates"),
        collect_set("box_code").alias("boxes"),
    )
    is_listed = expr(
        "array_contains(dates, reporting_date) AND array_contains(boxes, box_code)"
    )
    # This join and the group join both use bank as the join key, so they share one shuffle.
    labelled_totals = bank_totals.join(requests_by_bank, "bank", "left").select(
        *bank_totals.columns, when(is_listed, col("bank")).alias("listed_bank")
    )
    scoped_totals = groups.scope(labelled_totals)
    if can_broadcast:
        scoped_totals = _filter_requested_keys(scoped_totals, requested_keys)
    return scoped_totals.groupBy(*TOTAL_KEYS, "listed_bank").agg(
        F.sum("total").alias("total")
    )


def _filter_requested_positions(
    tagged_positions: DataFrame, requested_keys: DataFrame
) -> DataFrame:
    """Keep the positions whose box and date appear in ``requested_keys``.

    ``bank`` is set to null where no group or bank list needs it, so partial aggregation can combine
    those rows before the shuffle.
    """
    keys = ["box_code", "reporting_date"]
    requested_boxes = requested_keys.groupBy(*keys).agg(
        bool_or("needs_bank").alias("needs_bank")
    )
    return tagged_positions.join(broadcast(requested_boxes), keys).select(
        *keys, when(col("needs_bank"), col("bank")).alias("bank"), "position_value"
    )


def _filter_requested_keys(df: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Keep the rows whose box, date and group appear in ``requested_keys``."""
    requested_keys = requested_keys.select(
        *(col(key).alias(f"asked_{key}") for key in TOTAL_KEYS)
    )
    join_conditions = [expr(f"{key} <=> asked_{key}") for key in TOTAL_KEYS]
    return df.join(broadcast(requested_keys), join_conditions, "left_semi")
