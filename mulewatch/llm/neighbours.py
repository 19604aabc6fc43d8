"""Pair each document with the next one in ID order, without an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mulewatch.functions.frames import with_sql_columns, create_local_df
from mulewatch.llm.batches import select_id_and_text

MAX_CUTS = 100_000
MIN_DOCUMENTS_PER_RANGE = 64


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, next)`` per row, where ``next`` is the following row's text, wrapping around at the end.

    Rows are range-partitioned using a bounded sample of IDs as boundaries. The first document of each range is also
    copied to the end of the previous range, so the texts are shuffled only once. Null texts are treated as empty, and a
    single document is paired with itself. Rows that share an ID are ordered arbitrarily. Rows with a null ID sort first
    and are excluded from the wrap-around; if all IDs are null, the last row's ``next`` is empty.
    """
    docs = select_id_and_text(docs)
    ids = docs.select("doc_id")
    row_count, min_id = ids.selectExpr("count(*)", "coalesce(min(doc_id), 0)").first()
    sample_interval = max(MIN_DOCUMENTS_PER_RANGE, 2 * row_count // MAX_CUTS)
    sampled_ids = (
        ids.filter(f"pmod(xxhash64(doc_id), {sample_interval}) = 0")
        .dropna()
        .limit(MAX_CUTS)
        .toArrow()
    )
    boundaries = sorted({min_id, *sampled_ids["doc_id"].to_pylist()})
    bucketed = docs.withColumn(
        "cuts",
        create_local_df(
            docs.sparkSession, [{"cuts": boundaries}], "cuts array<long>"
        ).scalar(),
    )
    search_steps_sql = ", ".join(
        str(2**bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    binary_search_sql = "(at, step) -> at + IF(get(cuts, at + step) <= doc_id, step, 0)"
    bucketed = with_sql_columns(
        bucketed, own=f"aggregate(array({search_steps_sql}), 0, {binary_search_sql})"
    )
    range_ids_sql = f"slice(array(own, pmod(own - 1, {len(boundaries)})), 1, IF(cuts[own] = doc_id, 2, 1))"
    exploded = bucketed.selectExpr(
        "doc_id", "text", f"posexplode({range_ids_sql}) AS (guest, run)"
    )
    next_text_sql = (
        "coalesce(lead(text) OVER (PARTITION BY run ORDER BY guest, doc_id), '')"
    )
    return (
        with_sql_columns(exploded, next=next_text_sql)
        .filter("guest = 0")
        .select("doc_id", "text", "next")
    )
