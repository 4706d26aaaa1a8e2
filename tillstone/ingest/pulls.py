"""Check paginated pulls for completeness.

A pull reads the source at offsets 0, 100, 200 and so on until its feed's stop condition is met. It
succeeds only if every page up to that point is present and readable. All pulls are evaluated
together, using one small summary row per page.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillstone.functions.json import array_length
from tillstone.functions.text import literal
from tillstone.ingest.records import close, declared_count, parse_pages
from tillstone.operators.ordered import (
    SLICE_COLUMN,
    max_before,
    scan,
    scan_short_keys,
    sum_before,
)
from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.operators.upsert import get_latest_per_key
from tillstone.schemas import PAGE_SIZE, Feed
from tillstone.sources.scratch import (
    COMPACT_CODEC,
    materialize,
    materialize_with_metrics,
)

PULL_KEY = ("entity", "pull_id")

# Offsets are 32-bit, so even the longest possible pull has only about 5,000 slices of this size.
SLICE_RECORDS = 4096 * PAGE_SIZE

_IS_PAGE_ALIGNED = f"page_skip >= 0 AND page_skip % {PAGE_SIZE} = 0"


def get_latest_responses(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest parsed response per pull and page, with the time range of all attempts."""
    latest = get_latest_per_key(
        pages,
        ["pull_id", "page_skip"],
        ["fetch_id"],
        started_at="min(fetched_at)",
        finished_at="max(fetched_at)",
    )
    return with_columns(
        parse_pages(latest).drop("http_status"),
        entity=literal(feed.entity),
        readable="document IS NOT NULL",
        total=f"coalesce({declared_count('total')}, 0)",
        record_count=array_length("document", feed.entity),
    )


def store_responses(responses: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize responses without their bodies and report whether any pull exceeds one slice."""
    beyond_first_slice = f"count_if(page_skip DIV {SLICE_RECORDS} != 0)"
    stored, metrics = materialize_with_metrics(
        close(responses), COMPACT_CODEC, far_pages=beyond_first_slice
    )
    return stored, metrics["far_pages"] > 0


def resolve_pulls(responses: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Return the latest responses that make up successful pulls, and the outcome of every pull."""
    responses, has_long_pulls = store_responses(responses)
    pulls = materialize(summarize_pulls(responses, [feed], has_long_pulls))
    complete = pulls.filter("ending = 'complete'").selectExpr(*PULL_KEY, "stop_skip")
    valid_pages = responses.join(complete, list(PULL_KEY)).filter(
        f"{_IS_PAGE_ALIGNED} AND page_skip <= stop_skip"
    )
    return valid_pages, pulls


def summarize_pulls(
    responses: DataFrame, feeds: Iterable[Feed], has_long_pulls: bool
) -> DataFrame:
    """Return one row per pull with its stop offset and outcome.

    Responses may include a ``line_count`` column and a ``refusal`` column with the page's
    validation error. In the result, ``ending`` is ``complete``, ``absent``, ``unreadable`` or
    ``unfit``, and ``stop_skip`` is the offset of the page that ended the pull. Counts exclude a
    failed page and all later pages. If ``has_long_pulls`` is false, each pull is known to fit in
    one slice and is not split.
    """
    line_count_expr = "line_count" if "line_count" in responses.columns else "0"
    pages = responses.selectExpr(
        *PULL_KEY,
        "page_skip",
        "fetched_at",
        "started_at",
        "finished_at",
        "readable",
        "total",
        f"{_IS_PAGE_ALIGNED} AS asked_for",
        f"IF({_IS_PAGE_ALIGNED}, record_count, 0) AS page_records",
        f"IF({_IS_PAGE_ALIGNED}, {line_count_expr}, 0) AS page_lines",
        "refusal" if "refusal" in responses.columns else "string(NULL) AS refusal",
        f"page_skip DIV {SLICE_RECORDS} AS {SLICE_COLUMN}",
    )
    pages = (scan if has_long_pulls else scan_short_keys)(
        pages,
        PULL_KEY,
        ["page_skip"],
        due_skip=sum_before(f"IF(asked_for, {PAGE_SIZE}, 0)"),
        records_before=sum_before("page_records"),
        lines_before=sum_before("page_lines"),
        fetched_before=max_before("IF(asked_for, fetched_at, NULL)"),
    )
    is_last_page = " OR ".join(
        f"(entity = {literal(f.entity)} AND {f.last_page})" for f in feeds
    )
    stop_reason = f"""CASE
        WHEN NOT asked_for THEN NULL
        WHEN page_skip > due_skip THEN 'absent'
        WHEN NOT readable THEN 'unreadable'
        WHEN refusal IS NOT NULL THEN 'unfit'
        WHEN page_records = 0 OR {is_last_page} THEN 'complete'
    END"""
    return _aggregate_outcomes(with_columns(pages, ending=stop_reason))


def _aggregate_outcomes(pages: DataFrame) -> DataFrame:
    """Aggregate each pull up to its first page with a non-null ``ending``.

    If there is no such page, the pull's next expected page is reported as missing.
    """
    pulls = aggregate_by(
        pages,
        *PULL_KEY,
        stop="""min_by(struct(
                ending,
                due_skip,
                IF(ending = 'unfit', refusal, NULL) AS refusal,
                records_before + IF(ending = 'complete', page_records, 0) AS records,
                lines_before + IF(ending = 'complete', page_lines, 0) AS lines,
                greatest(fetched_before, fetched_at) AS fetched_at
            ), page_skip) FILTER (WHERE ending IS NOT NULL)""",
        next_skip=f"{PAGE_SIZE} * count_if(asked_for)",
        all_records="sum(page_records)",
        all_lines="sum(page_lines)",
        claimed_total="max(total)",
        started_at="min(started_at)",
        finished_at="max(finished_at)",
    )
    stop_reason = "coalesce(stop.ending, 'absent')"
    stop_skip = "coalesce(stop.due_skip, next_skip)"
    return pulls.selectExpr(
        *PULL_KEY,
        f"{stop_reason} AS ending",
        f"{stop_skip} AS stop_skip",
        "IF(stop.ending = 'complete', 'SUCCESS', 'FAILED') AS status",
        "coalesce(stop.records, all_records) AS record_count",
        "coalesce(stop.lines, all_lines) AS line_count",
        "stop.fetched_at AS extracted_at",
        "claimed_total",
        "started_at",
        "finished_at",
        f"""IF(stop.ending = 'complete', NULL, concat_ws(' ',
            'the page at offset', {stop_skip}, 'is', {stop_reason}, concat('(', stop.refusal, ')')
        )) AS error_message""",
    )
