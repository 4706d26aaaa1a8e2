"""Test the paginated API, snapshot file and relational database sources."""

import io
import json
import uuid
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.support import timestamp_at, page, rows, make_snapshot, write_shop
from tillstone.ingest.service import live_api_pull, read_paged
from tillstone.plans.build import register_session_views
from tillstone.plans.refresh import refresh
from tillstone.sources import http
from tillstone.sources.envelopes import MALFORMED_FILES_TABLE, json_envelope_scan
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse

SERVICE_URL = "https://shop.invalid"


def make_fake_client(num_records, reported_total, failing_page=None):
    """Build a fake API client that serves ``num_records`` per entity with ``reported_total``."""

    def fake_get(url, timeout):
        parsed_url = urlsplit(url)
        limit, skip = (
            int(parse_qs(parsed_url.query)[name][0]) for name in ("limit", "skip")
        )
        assert (limit, timeout) == (100, 30)
        entity = parsed_url.path.strip("/")
        if (entity, skip) == failing_page:
            return 503, "back soon"
        records = [{"id": n} for n in range(skip, min(skip + limit, num_records))]
        return 200, json.dumps({entity: records, "total": reported_total})

    return http.PageClient(first_pause_seconds=0, connections=2, get=fake_get)


@pytest.mark.parametrize(
    ("answers", "statuses"),
    [
        ([(None, None), (200, '{"cut'), (200, "{}")], [None, 200, 200]),
        ([(429, ""), (200, "{}"), (500, "")], [429, 200]),
        ([(500, "")] * 9, [500] * 3),
        ([(404, ""), (200, "{}")], [404]),
    ],
)
def test_fetch_retries_only_transient_errors(answers, statuses):
    responses = iter(answers)
    client = http.PageClient(first_pause_seconds=0, get=lambda *_: next(responses))
    assert [
        attempt["http_status"] for attempt in client.fetch(SERVICE_URL, 100, 0)
    ] == statuses


@pytest.mark.parametrize(
    ("error", "response"),
    [
        (TimeoutError(), (None, None)),
        (
            HTTPError(SERVICE_URL, 503, "busy", None, io.BytesIO("später".encode())),
            (503, "später"),
        ),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, response):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", failing_urlopen)
    assert http.http_get(SERVICE_URL, 30) == response


@pytest.mark.parametrize("total", [450, None, 10**15])
def test_read_paged_returns_all_records_regardless_of_reported_total(spark, total):
    result_df = read_paged(
        spark, f"{SERVICE_URL}/recipes", "recipes", make_fake_client(450, total)
    )
    assert rows(result_df, "record_id") == [(n,) for n in range(450)]


def test_read_paged_raises_when_retries_are_exhausted(spark):
    with pytest.raises(ConnectionError, match="offset 100 is unreadable"):
        read_paged(
            spark,
            f"{SERVICE_URL}/carts",
            "carts",
            make_fake_client(250, 250, ("carts", 100)),
        )


def test_read_paged_reads_landed_responses_from_path(spark, tmp_path):
    pages = [
        page("carts", 1, 1, 0, [{"id": 1}], 100),
        page("carts", 2, 1, 100, [{"id": 2}], 100),
    ]
    data_dir = write_shop(tmp_path, cart_pages=pages)
    assert rows(read_paged(spark, data_dir, "carts"), "record_id") == [(1,)]


def test_refresh_succeeds_with_live_pull_as_only_input(spark, warehouse_dir):
    live_api_pull(spark, SERVICE_URL, warehouse_dir, make_fake_client(3, 3))
    shop = Shop(spark, warehouse_dir, warehouse_dir)
    assert refresh(shop).failed_loads == 0
    new_session = spark.newSession()
    register_session_views(Shop(new_session, warehouse_dir, warehouse_dir))
    for view in ("marts_dim_products", "marts_dim_users", "staging_stg_carts"):
        assert new_session.table(view).count() == 3


def test_malformed_snapshot_files_are_recorded_and_skipped(
    spark, tmp_path, warehouse_dir
):
    users = [{"id": "7", "email": "é@x.example", "address": {"city": 5}}, None]
    # Files 2 to 4 are deliberately malformed.
    bodies = {
        1: make_snapshot(1, users, "9")["body"],
        2: "",
        3: '{"users": [{"id": 1}',
        4: '{"users": 1}',
    }
    (tmp_path / "files").mkdir()
    for snapshot_id, body in bodies.items():
        (tmp_path / "files" / f"{snapshot_id}.json").write_text(body, encoding="utf-8")
    assert rows(json_envelope_scan(spark, str(tmp_path / "files"), warehouse_dir)) == [
        (1, 0, "shop_users", timestamp_at(seconds=0.5), 9, 7, "é@x.example", None),
        (1, 1, "shop_users", timestamp_at(seconds=0.5), 9, None, None, None),
    ]
    assert rows(Warehouse(spark, warehouse_dir).read(MALFORMED_FILES_TABLE)) == [
        ("2.json", "empty"),
        ("3.json", "no JSON object"),
        ("4.json", "no users array"),
    ]
