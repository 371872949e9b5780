"""Extract the main text of web pages by inferring each host's template from all of its pages.

The first scan counts the tokens on every page. Spark aggregates the counts into occurrence vectors
and groups frequent tokens into equivalence classes. The vectors are stored as sums of hashes, so
their size per token is constant however many pages a host has. Each host's classes are nested into
a template, and a second scan extracts the content of the template's main slot from every page.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.markup import ROOT_TOKEN, parse
from adtally.llm.tasks import Batches, map_batches
from adtally.llm.templates import Role, count_tokens, main_text, nest_classes
from adtally.llm.texts import fold_case
from adtally.sources.scratch import materialize

MIN_SHARE = 0.1

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_TOKEN_COUNT_COLUMNS = ("token", "parent", "slot", "is_text", "count", "prose")
_TEMPLATE_SCHEMA = (
    "host string, roles array<struct<"
    "token bigint, class_no bigint, outer_class bigint, slot_chars double, stock boolean>>"
)
_ROLE_TYPE = pa.struct(
    zip(Role._fields, ("int64", "int64", "int64", "double", "bool"), strict=True)
)
_PAGES_PER_BATCH = 500


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return pages.select(
        F.col("page_id").cast("bigint"),
        url,
        F.nullif(F.regexp_extract(fold_case(url), _HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )


def _count_batch_tokens(batch: pa.RecordBatch) -> Batches:
    for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
        pages = batch.slice(start, _PAGES_PER_BATCH)
        counts = [
            np.array(count_tokens(parse(html.as_py())), np.int64)
            for html in pages["html"]
        ]
        page_idx = np.repeat(np.arange(len(counts)), [*map(len, counts)])
        key_columns = {name: pages[name].take(page_idx) for name in ("host", "page")}
        count_columns = dict(
            zip(_TOKEN_COUNT_COLUMNS, np.concatenate(counts).T, strict=True)
        )
        yield pa.record_batch(key_columns | count_columns)


def _nest_batch_classes(batch: pa.RecordBatch) -> Batches:
    roles = [nest_classes(classes.as_py()) for classes in batch["classes"]]
    yield pa.record_batch(
        {"host": batch["host"], "roles": pa.array(roles, pa.list_(_ROLE_TYPE))}
    )


def infer_templates(pages: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Infer a template for each host with at least two pages.

    Returns a materialized row per ``host`` with the ``roles`` of its template's tokens. A token
    must appear on at least two pages and at least ``min_share`` of its host's pages. This bounds a
    template to ``1 / min_share`` times the average page size, however many pages the host has.
    """
    host_pages = _with_hosts(pages).filter(F.col("host").isNotNull())
    host_pages = host_pages.select("host", F.xxhash64("html").alias("page"), "html")
    schema = "host string, page bigint, " + ", ".join(
        f"{name} bigint" for name in _TOKEN_COUNT_COLUMNS
    )
    tokens = materialize(
        map_batches(host_pages, _count_batch_tokens, schema)
        .groupBy("host", "token", "parent", "slot", "is_text")
        .agg(
            F.sum(F.hash("page", "count")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("prose").alias("prose"),
        )
        .filter("pages > 1")
    )
    page_counts = tokens.filter(F.col("token") == ROOT_TOKEN).select(
        "host", F.col("pages").alias("total")
    )
    token_struct = F.struct("token", "parent", "slot", "is_text", "prose")
    classes = (
        tokens.join(page_counts, "host")
        .filter(F.col("pages") >= min_share * F.col("total"))
        .repartition("host")
        .groupBy("host", "vector", "pages")
        .agg(F.sort_array(F.collect_list(token_struct)).alias("tokens"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("pages", "tokens"))).alias("classes"))
    )
    return materialize(map_batches(classes, _nest_batch_classes, _TEMPLATE_SCHEMA))


def _extract_batch_text(batch: pa.RecordBatch) -> Batches:
    templates, results = {}, []
    hosts = batch["host"].to_pylist()
    for host, roles, html in zip(hosts, batch["roles"], batch["html"], strict=True):
        if host not in templates:
            templates[host] = {
                role["token"]: Role(**role) for role in roles.as_py() or ()
            }
        results.append(main_text(parse(html.as_py()), templates[host]))
    texts, templated = map(list, zip(*results, strict=True))
    key_columns = {name: batch[name] for name in ("page_id", "url")}
    yield pa.record_batch(key_columns | {"text": texts, "templated": templated})


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page, removing boilerplate.

    ``pages`` has ``page_id``, ``url`` and ``html``. The result has one row per input row, with
    ``page_id``, ``url``, ``text`` and ``templated``.

    ``text`` is the article and its headline, one line per block, with character references decoded
    and whitespace collapsed; a line break ends a block. Menus, ads, forms and comments are removed.
    ``templates`` are inferred from ``pages`` by default, but may come from an earlier crawl.

    If a page is the only one on its host, has no URL or matches no template, extraction falls back
    to the page's own markup and ``templated`` is false. Null or empty HTML produces an empty text,
    and truncated HTML is parsed as far as possible. Ties between equally large slots go to the
    first. Duplicate rows are preserved, and empty input returns no rows.
    """
    if templates is None:
        templates = infer_templates(pages)
    pages_with_templates = _with_hosts(pages).join(templates, "host", "left")
    schema = "page_id bigint, url string, text string, templated boolean"
    return map_batches(pages_with_templates, _extract_batch_text, schema)
