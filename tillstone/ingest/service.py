"""Read an offset-paginated JSON API, either live or from its landed responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillstone.functions.text import literal
from tillstone.ingest import records
from tillstone.ingest.pulls import (
    PULL_KEY,
    get_latest_responses,
    resolve_pulls,
    store_responses,
    summarize_pulls,
)
from tillstone.operators.relational import explode_range, with_columns, union_by_name
from tillstone.schemas import FEEDS, PAGE_SIZE, PRODUCT_FEED, Feed
from tillstone.session import prepare, run_concurrently
from tillstone.sources import http
from tillstone.sources.http import PageClient
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.shop import Shop

# Pickle the client module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http)

DEFAULT_CLIENT = PageClient()

# The highest page index whose offset fits the page tables' 32-bit column.
MAX_PAGE_INDEX = (2**31 - 1) // PAGE_SIZE
# Trust a reported total only up to this multiple of the pages already known to exist.
MAX_GROWTH = 1000
# Live pull and response ids start here, so they sort after all ids in a data directory.
LIVE_ID_OFFSET = 10**18


def read_paged(
    spark: SparkSession,
    location: str,
    array_key: str,
    client: PageClient = DEFAULT_CLIENT,
) -> DataFrame:
    """Read the records in ``array_key`` from a paginated API, with their position, id and JSON.

    A URL is paginated by limit and skip, and a page that still fails after the client's retries
    fails the pull. Any other location is a shop whose landed responses are replayed instead:
    each request uses the last recorded attempt, and a failed pull returns no rows.
    """
    if not location.startswith(("http://", "https://")):
        feed = FEEDS[array_key]
        return _extract_pull_records(Shop(spark, location).table(feed.pages), feed)
    feed = FEEDS.get(array_key) or replace(PRODUCT_FEED, entity=array_key)
    responses, pulls = crawl(
        _create_pull(prepare(spark), feed, location, 1), [feed], client
    )
    if error := pulls.first().error_message:
        raise ConnectionError(f"could not read {location}: {error}")
    return _extract_pull_records(
        responses.withColumnRenamed("attempt", "fetch_id"), feed
    )


def _extract_pull_records(pages: DataFrame, feed: Feed) -> DataFrame:
    responses = with_columns(
        get_latest_responses(pages, feed),
        record_id=records.record_ids(feed.entity),
        raw_json=records.record_texts(feed.entity),
    )
    resolved_pages, _ = resolve_pulls(responses, feed)
    exploded = records.unnest(
        resolved_pages,
        "arrays_zip(record_id, raw_json)",
        "record",
        *PULL_KEY,
        "page_skip",
    )
    return exploded.selectExpr(*PULL_KEY, "page_skip", "pos", "record.*")


def paged_source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pulls of the three feeds as one table of records.

    Each pull is read up to its feed's last page. Pulls with a missing or invalid page yield no rows.
    """
    readers = (
        partial(read_paged, spark, str(data_dir), array_key) for array_key in FEEDS
    )
    return union_by_name(run_concurrently(spark, *readers))


def crawl(
    pulls: DataFrame, feeds: Sequence[Feed], client: PageClient
) -> tuple[DataFrame, DataFrame]:
    """Run pulls, given as ``entity``, ``pull_id`` and ``url``, on the executors.

    Returns all responses, and each pull's outcome from :func:`summarize_pulls`. Pages are fetched
    in batches: the first page, then all pages implied by its total, then doubling the page count
    until the pull ends. Each batch is materialized, so losing an executor repeats only its requests.
    """
    pulls = materialize(pulls)
    requests = with_columns(pulls, page_skip="0")
    fetch = partial(client.fetch_all, limit=PAGE_SIZE)
    batches, summaries, has_long_pulls = [], [], False
    while True:
        partitioned = requests.repartition(client.connections, *PULL_KEY, "page_skip")
        batches.append(
            materialize(
                partitioned.mapInArrow(fetch, from_arrow_schema(http.RESPONSE_SCHEMA))
            )
        )
        attempts = batches[-1].withColumnRenamed("attempt", "fetch_id")
        latest_responses = union_by_name(
            get_latest_responses(_filter_by_feed(attempts, feed), feed)
            for feed in feeds
        )
        summary, batch_has_long_pulls = store_responses(latest_responses)
        summaries.append(summary)
        has_long_pulls |= batch_has_long_pulls
        is_unfinished = (
            f"ending = 'absent' AND stop_skip <= {MAX_PAGE_INDEX * PAGE_SIZE}"
        )
        outcomes, metrics = materialize_with_metrics(
            summarize_pulls(union_by_name(summaries), feeds, has_long_pulls),
            unfinished=f"count_if({is_unfinished})",
        )
        if not metrics["unfinished"]:
            return union_by_name(batches), outcomes
        requests = _build_next_requests(
            outcomes.where(is_unfinished).join(pulls, list(PULL_KEY))
        )


def _build_next_requests(unfinished_pulls: DataFrame) -> DataFrame:
    ranges = unfinished_pulls.selectExpr(
        *PULL_KEY,
        "url",
        f"stop_skip DIV {PAGE_SIZE} AS due",
        f"ceil(claimed_total / {PAGE_SIZE}) AS promised",
    )
    last_page = f"least(IF(promised >= due, promised, 2 * due), {MAX_GROWTH} * due, {MAX_PAGE_INDEX})"
    pages = explode_range(ranges, "due", last_page, "page")
    return pages.selectExpr(*PULL_KEY, "url", f"int(page * {PAGE_SIZE}) AS page_skip")


def land_pulls(pulls: DataFrame, shop: Shop, client: PageClient) -> DataFrame:
    """Run pulls, append their responses to the page tables, and return a summary of each pull.

    The landed responses and their order match a sequential fetch. Pages fetched past the end of a
    pull or after its failure are discarded, so that neither batching nor task timing can affect
    which record a stream keeps.
    """
    feeds = list(FEEDS.values())
    responses, outcomes = crawl(pulls, feeds, client)
    stop_offsets = outcomes.select(*PULL_KEY, "stop_skip")
    in_range_responses = responses.join(stop_offsets, list(PULL_KEY)).where(
        "page_skip <= stop_skip"
    )
    landing_tables = {}
    for feed in feeds:
        sorted_responses = _filter_by_feed(in_range_responses, feed).sort(
            "pull_id", "page_skip", "attempt"
        )
        fetch_id = f"{_next_id(shop, feed, 'fetch_id')} + monotonically_increasing_id()"
        landing_tables[f"raw.{feed.pages}"] = sorted_responses.selectExpr(
            f"{fetch_id} AS fetch_id",
            "pull_id",
            "page_skip",
            "fetched_at",
            "http_status",
            "body",
        )
    shop.warehouse.publish(land=landing_tables)
    return outcomes.selectExpr(
        *PULL_KEY,
        "status",
        f"stop_skip DIV {PAGE_SIZE} + int(status = 'SUCCESS') AS pages",
        "record_count AS records",
        "error_message",
    )


def live_api_pull(
    spark: SparkSession,
    base_url: str,
    warehouse_dir: str,
    client: PageClient = DEFAULT_CLIENT,
) -> DataFrame:
    """Pull products, carts and users from the live API and land the responses for loading.

    Responses are landed unmodified, so the user pages still contain passwords.
    """
    shop = Shop(spark, warehouse_dir, warehouse_dir)
    return land_pulls(plan_next_pulls(shop, base_url), shop, client)


def plan_next_pulls(shop: Shop, base_url: str) -> DataFrame:
    """Create one pull per feed, with an id higher than any already landed for that feed."""
    base_url = base_url.rstrip("/")
    return union_by_name(
        _create_pull(
            shop.spark, feed, f"{base_url}/{entity}", _next_id(shop, feed, "pull_id")
        )
        for entity, feed in FEEDS.items()
    )


def _create_pull(spark: SparkSession, feed: Feed, url: str, pull_id: int) -> DataFrame:
    params = [feed.entity, pull_id, url]
    return spark.sql("SELECT ? AS entity, bigint(?) AS pull_id, ? AS url", params)


def _filter_by_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    return responses.where(f"entity = {literal(feed.entity)}")


def _next_id(shop: Shop, feed: Feed, column: str) -> int:
    landed_pages = shop.table(feed.pages, missing_ok=True)
    return landed_pages.selectExpr(
        f"greatest(max({column}), {LIVE_ID_OFFSET}) + 1"
    ).first()[0]
