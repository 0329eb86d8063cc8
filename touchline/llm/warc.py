"""Store pages in WARC archives with deduplicated payloads, and read them back through the ``warc`` data source."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import text_or_empty
from touchline.llm.warc_source import WarcDataSource
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.scratch import materialize
from touchline.sources.files import qualify_path

# Smaller payloads aren't worth deduplicating: the revisit record would take almost as much space.
MIN_REVISIT_BYTES = 1_000
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable filter pushdown, which Spark requires for it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, where: Column | str = "true"
) -> DataFrame:
    """Read records from a WARC file or directory, using the session's maximum file partition size.

    Predicates on header columns in ``where`` are pushed down, so the blocks of non-matching records are never decoded.
    Filters applied to the result later are evaluated by Spark. Spark 4.1 applies the most recently pushed filters to
    every scan of a loaded Python source, so a self-join or self-union would otherwise lose rows.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        payloads=payloads, partitionBytes=partition_bytes, pushFilters=True
    )
    # The second predicate is always true, but Spark treats it as nondeterministic, which blocks further pushdown.
    return (
        reader.load(qualify_path(spark, path))
        .filter(where)
        .filter(F.spark_partition_id() >= 0)
    )


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per (``page_id``, ``url``, ``html``) row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes the response, and
    the others become revisits that refer to it. Finding duplicates shuffles only digests. Payloads are shuffled only
    if there are too many duplicate digests to broadcast.
    """
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
    )
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    df = lookup_join(
        df,
        broadcast_if_small(materialize(duplicates.drop("copies"))),
        ["payload_digest"],
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    headers = {
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Identified-Payload-Type": F.lit("text/html; charset=utf-8"),
    }
    return df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id")).alias("record_id"),
        F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce(F.col("url").cast("string"), F.lit(PLACEHOLDER_URL)).alias(
            "target_uri"
        ),
        F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
        "payload_digest",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.lit(200).alias("http_status"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Append the records from :func:`build_page_records` to a directory accessible to all executors.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Revisits never refer to a page
    with a null ID. Duplicate rows produce duplicate records. Other columns are ignored. Empty input writes no files.
    """
    register(pages.sparkSession)
    records = build_page_records(
        pages, fetched_at or datetime.now(UTC), min_revisit_bytes
    )
    records.write.format("warc").mode("append").save(
        qualify_path(pages.sparkSession, folder)
    )


def read_pages(spark: SparkSession, folder: str, **payload_exprs: Column) -> DataFrame:
    """Read each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page ID) and payload-derived columns.

    Each keyword argument defines a column as an expression over ``payload``; the default is ``html``, the payload as
    text. Expressions are evaluated once per response and joined to its revisits, whose own blocks are never decoded.
    A revisit whose response is missing from the directory gets nulls.
    """
    payload_exprs = payload_exprs or {"html": F.col("payload").cast("string")}
    page_cols = [
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        F.col("target_uri").alias("url"),
    ]

    def read_by_type(record_type: str, payloads: bool) -> DataFrame:
        return read_records(
            spark, folder, payloads, where=F.col("record_type") == record_type
        )

    payload_cols = [expr.alias(name) for name, expr in payload_exprs.items()]
    responses = materialize(
        read_by_type("response", payloads=True).select(
            *page_cols, "record_type", "record_id", *payload_cols
        )
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_exprs
    )
    revisits = read_by_type("revisit", payloads=False).select(
        *page_cols, "record_type", F.col("refers_to").alias("record_id")
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"]
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def _record_id(page_id: Column) -> Column:
    """Derive a name-based UUID from the page ID and payload, so a revisit can refer to its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(":", page_id.cast("string"), "payload_digest"))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
