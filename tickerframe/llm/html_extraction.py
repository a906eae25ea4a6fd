"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Each task aligns its pages into one partial wrapper per host. Only the partial wrappers are shuffled, and they are
merged in a two-stage salted aggregation, so even a host with a third of all pages causes no skew. A second pass
matches each page against its host's wrapper, which is sent once per task rather than once per page.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.llm.frames import BROADCAST_BYTES, nest_input_columns, text_or_empty
from tickerframe.llm.html_tokens import Node, parse_page
from tickerframe.llm.wrappers import Wrapper
from tickerframe.session import materialize

_SALT_BUCKETS = 256
# A task flushes its partial wrappers once they reach this many tokens.
_TOKENS_PER_TASK = 100_000
_BUCKET_BYTES = 16 * 2**20


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html`` using the wrapper for the host in ``url``.

    Menus, page headers, footers, sidebars, notices, ads, forms, code and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. Wrappers are inferred from ``pages`` unless provided. If they total at most
    ``broadcast_bytes``, they are broadcast and the pages are not shuffled.

    Null, empty and article-less pages yield an empty string. Pages without a host or wrapper are processed standalone.
    Duplicate pages each get their text and do not cause it to be treated as boilerplate. Ties between candidate sections
    go to the first. Malformed, very long or arbitrarily nested markup is supported, and empty input yields no rows.
    All other columns are preserved, except that an existing ``text`` column is replaced.
    """
    host_wrappers = materialize(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    pages_with_host = nest_input_columns(
        pages, ("text",), host=_url_host(), html=text_or_empty("html")
    )
    if (
        host_wrappers.agg(F.sum(F.octet_length(F.concat("host", "wrapper")))).first()[0]
        or 0
    ) > broadcast_bytes:
        return _extract_by_host(pages_with_host, host_wrappers).select("row.*", "text")
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(host_wrappers.collect())
    )

    def extract_text(html_pages: pa.Array, hosts: pa.Array) -> pa.Array:
        return _extract_batch(html_pages, hosts, broadcast_wrappers.value)

    return pages_with_host.select(
        "row.*", F.arrow_udf(extract_text, "string")("html", "host").alias("text")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, along with its human-readable ``expression``."""
    schema = "host string, wrapper string, expression string"
    partial_wrappers = (
        pages.select(_url_host().alias("host"), text_or_empty("html").alias("html"))
        .filter(F.col("host") != "")
        .mapInArrow(_align_pages, "host string, wrapper string")
    )
    salted = partial_wrappers.withColumn(
        "salt", F.pmod(F.xxhash64("wrapper"), _SALT_BUCKETS)
    ).groupBy("host", "salt")
    merged = salted.applyInArrow(_align_wrappers, schema).drop("expression")
    return merged.groupBy("host").applyInArrow(_align_wrappers, schema)


def _extract_by_host(pages_with_host: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by salting each host's pages into bounded-size buckets and replicating its wrapper to each one."""

    def extract_bucket(pages: pa.Table, bucket_wrappers: pa.Table) -> pa.Table:
        wrappers_by_host = dict(
            zip(
                bucket_wrappers["host"].to_pylist(),
                bucket_wrappers["wrapper"].to_pylist(),
                strict=True,
            )
        )
        return pa.table(
            {
                "row": pages["row"],
                "text": _extract_batch(pages["html"], pages["host"], wrappers_by_host),
            }
        )

    buckets_per_host = pages_with_host.groupBy("host").agg(
        F.ceil(F.sum(F.octet_length("html") + 100) / _BUCKET_BYTES).alias("lanes")
    )
    buckets_per_host = materialize(buckets_per_host)
    salted_pages = pages_with_host.withColumn(
        "draw", F.monotonically_increasing_id()
    ).join(buckets_per_host, "host")
    salted_pages = salted_pages.withColumn("lane", F.pmod(F.xxhash64("draw"), "lanes"))
    replicated_wrappers = wrappers.join(buckets_per_host, "host").select(
        "host", "wrapper", F.expr("explode(sequence(0L, lanes - 1)) AS lane")
    )
    cogrouped = salted_pages.groupBy("host", "lane").cogroup(
        replicated_wrappers.groupBy("host", "lane")
    )
    return cogrouped.applyInArrow(
        extract_bucket,
        pages_with_host.select("row", F.col("html").alias("text")).schema,
    )


def _url_host() -> Column:
    host_pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(text_or_empty("url")), host_pattern, 1)


def _parse_pages(html_pages: pa.Array) -> Iterator[Node]:
    return (
        parse_page(html.as_py().decode(errors="replace"))
        for html in html_pages.cast(pa.large_binary())
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers, token_count = defaultdict(Wrapper), 0

    def serialize_wrappers() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "host": [*wrappers],
                "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
            }
        )

    for batch in batches:
        for host, page in zip(
            batch["host"].to_pylist(), _parse_pages(batch["html"]), strict=True
        ):
            previous_count = len(wrappers[host].patterns) if host in wrappers else 0
            wrappers[host].align_page(page)
            token_count += len(wrappers[host].patterns) - previous_count
            if token_count >= _TOKENS_PER_TASK:
                yield serialize_wrappers()
                wrappers.clear()
                token_count = 0
    if wrappers:
        yield serialize_wrappers()


def _align_wrappers(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    wrapper = Wrapper()
    for batch in batches:
        for wrapper_json in sorted(batch["wrapper"].to_pylist()):
            wrapper.align_json(wrapper_json)
    columns = [[key[0].as_py()], [wrapper.to_json()], [wrapper.expression()]]
    yield pa.record_batch(columns, ["host", "wrapper", "expression"])


def _extract_batch(
    html_pages: pa.Array, hosts: pa.Array, wrappers_by_host: Mapping[str, str]
) -> pa.Array:
    @lru_cache(maxsize=1024)
    def load_wrapper(host: str) -> Wrapper:
        return (
            Wrapper().align_json(wrappers_by_host[host])
            if host in wrappers_by_host
            else Wrapper()
        )

    host_page_pairs = zip(hosts.to_pylist(), _parse_pages(html_pages), strict=True)
    return pa.array(
        [load_wrapper(host).main_text(page) for host, page in host_page_pairs],
        pa.string(),
    )
