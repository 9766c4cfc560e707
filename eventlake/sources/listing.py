"""Parse directory listing pages into file records.

Several sources usually share a directory, so each page is parsed once and its rows are then
joined to the catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    get,
    lit,
    struct,
    transform,
    when,
)

from eventlake.functions import markup
from eventlake.functions.timestamps import parse_listing_time
from eventlake.operators.evaluation import evaluated_once
from eventlake.sources.archive import read_table
from eventlake.tasks import repartition_without_coalescing
from eventlake.sources.catalog import directory_sources

HTTP_OK = 200

# A file's row has a link, a timestamp, a size and a description.
MIN_CELLS = 4


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse successfully fetched pages into one row per HTML table row.

    ``flaw`` is null for a valid file entry, otherwise ``few_cells``, ``no_link`` or ``bad_time``.
    """
    cells = (
        repartition_without_coalescing(
            pages.filter(col("status") == HTTP_OK), "fetch_id"
        )
        .select(
            "fetch_id",
            "url",
            explode(markup.extract_table_rows(col("html"))).alias("row"),
        )
        .withColumn("cells", markup.extract_data_cells(col("row")))
    )
    link, time, size = (get("cells", index) for index in range(3))
    encoded = array(
        markup.extract_first_href(link),
        markup.strip_tags(time),
        markup.strip_tags(size),
    )
    extracted = cells.select(
        "fetch_id", "url", F.size("cells").alias("cells"), encoded.alias("texts")
    )
    decoded = evaluated_once(extracted).withColumn(
        "texts", transform("texts", markup.decode_entities)
    )

    href, time, size = (col("texts")[index] for index in range(3))
    modified = parse_listing_time(markup.collapse_whitespace(time))
    size = markup.collapse_whitespace(size)
    size_bytes = when(size.rlike(r"^\d++\z"), size.try_cast("bigint"))
    skip_reason = (
        when(col("cells") < MIN_CELLS, "few_cells")
        .when(href == "", "no_link")
        .when(modified.isNull(), "bad_time")
    )
    rows = decoded.select(
        "fetch_id",
        col("url").alias("page_url"),
        href.alias("file_name"),
        modified.alias("modified"),
        coalesce(size_bytes, lit(0)).alias("size_bytes"),
        skip_reason.alias("flaw"),
    )
    return evaluated_once(rows)


def extract_file_records(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one record per listed file and matching source. A size of 0 means unknown."""
    matched = _join_sources(rows.filter(col("flaw").isNull()), catalog, "inner")
    return matched.select(
        "fetch_id",
        explode("wanted_by").alias("source"),
        "file_name",
        concat("page_url", "file_name").alias("url"),
        "modified",
        "size_bytes",
    )


def count_parse_outcomes(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the accepted and skipped table rows per directory, broken down by skip reason."""
    match_outcome = when(F.size("wanted_by") > 0, "accepted").otherwise("no_source")
    return (
        _join_sources(rows, catalog, "left")
        .groupBy(
            col("page_url").alias("url"),
            coalesce("flaw", match_outcome).alias("verdict"),
        )
        .agg(count("*").alias("table_rows"), count_distinct("fetch_id").alias("pages"))
    )


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each source's file records from the archived listing pages."""
    rows = parse_pages(read_table(spark, data_dir, "listing_pages"))
    return extract_file_records(rows, read_table(spark, data_dir, "source_catalog"))


def listing_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the parse outcomes of all listing rows, to show why files are skipped."""
    rows = parse_pages(read_table(spark, data_dir, "listing_pages"))
    return count_parse_outcomes(rows, read_table(spark, data_dir, "source_catalog"))


def _join_sources(rows: DataFrame, catalog: DataFrame, how: str) -> DataFrame:
    """Add ``wanted_by``, the names of the page's sources whose prefix and suffixes match the file name."""
    sources_by_directory = (
        directory_sources(catalog)
        .groupBy(col("url").alias("page_url"))
        .agg(collect_list(struct("name", "prefix", "suffixes")).alias("sources"))
    )
    file_name = col("file_name")
    matching_sources = F.filter(
        "sources",
        lambda source: file_name.startswith(source["prefix"])
        & exists(source["suffixes"], lambda suffix: file_name.endswith(suffix)),
    )
    return rows.join(sources_by_directory, "page_url", how).withColumn(
        "wanted_by", matching_sources["name"]
    )
