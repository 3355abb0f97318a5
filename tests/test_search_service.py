"""Tests for sending requests and saving responses. The service is stubbed, so no network calls are made."""

import io
import urllib.error
import urllib.request

import pytest

from legwork.plans import planning
from legwork.session import settings
from legwork.sources.search_service import (
    URL_SETTING,
    HttpPost,
    Response,
    SearchService,
    get_configured_source,
)
from tests import by_hand
from tests.support import collect_rows


def make_stub_service(*outcomes) -> SearchService:
    remaining = iter(outcomes)

    def send(request: bytes) -> Response:
        outcome = next(remaining)
        if isinstance(outcome, Exception):
            raise outcome
        return Response(outcome, b"<r/>")

    return SearchService(send, attempts=3, first_pause_seconds=0)


@pytest.mark.parametrize(
    ("outcomes", "attempts", "error"),
    [
        ([200], 1, None),
        ([503, TimeoutError("slow"), 200], 3, None),
        ([429, 429, 429], 3, "HTTP 429"),
        ([400], 1, "HTTP 400"),
        ([500, 500, ConnectionResetError("gone")], 3, "ConnectionResetError: gone"),
    ],
)
def test_only_transient_failures_are_retried(outcomes, attempts, error):
    actual_attempts, _, last_error = make_stub_service(*outcomes).ask(b"<search/>")
    assert (actual_attempts, last_error) == (attempts, error)


def test_sends_each_request_once_and_saves_only_successful_responses(
    spark, messy_dir, tmp_path
):
    call_log = tmp_path / "calls"

    def echo_unless_cargo(request: bytes) -> Response:
        with call_log.open("a") as log_file:
            log_file.write("x")
        return (
            Response(403, b"")
            if b"<permittedServiceType>F<" in request
            else Response(200, request)
        )

    fetched_df = planning.fetch_search_results(
        spark,
        messy_dir,
        str(tmp_path),
        service=SearchService(echo_unless_cargo, connections=3),
    )
    outcomes = collect_rows(fetched_df)
    assert (
        len(outcomes)
        == fetched_df.count()
        == len(call_log.read_text())
        == len(by_hand.requests(messy_dir))
    )
    assert {outcome["status"] for outcome in outcomes} == {"saved", "failed"}
    for outcome in outcomes:
        response_path = (
            tmp_path
            / "results"
            / "workbook_id={}/{}".format(*by_hand.answer_file(outcome))
        )
        if outcome["flight_type"] == "F":
            assert (
                outcome["status"],
                outcome["http_status"],
                response_path.exists(),
            ) == ("failed", 403, False)
        else:
            assert (outcome["status"], outcome["body_bytes"]) == (
                "saved",
                len(response_path.read_bytes()),
            )


def test_task_retry_skips_requests_with_saved_responses(spark, messy_dir, tmp_path):
    call_log = tmp_path / "calls"
    request_count = len(by_hand.requests(messy_dir))

    def fail_on_tenth_call(request: bytes) -> Response:
        with call_log.open("a") as log_file:
            log_file.write("x")
        if len(call_log.read_text()) == 10:
            raise RuntimeError("the executor is gone")
        return Response(200, b"<r/>")

    def fetch():
        service = SearchService(fail_on_tenth_call, connections=1)
        return collect_rows(
            planning.fetch_search_results(
                spark, messy_dir, str(tmp_path), service=service
            )
        )

    assert sorted(outcome["attempts"] for outcome in fetch()) == [0] * 9 + [1] * (
        request_count - 9
    )
    assert len(call_log.read_text()) == request_count + 1
    assert {outcome["attempts"] for outcome in fetch()} == {
        1
    }, "a new call must not reuse old answers"


def test_http_post_sends_xml_and_converts_http_error_to_response(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_method(), request.data, timeout) == (
            "POST",
            b"<search/>",
            5,
        )
        assert request.get_header("Content-type").startswith("text/xml")
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO()
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert HttpPost("https://search.example/flights", timeout_seconds=5)(
        b"<search/>"
    ) == Response(429, b"")


def test_fetch_requires_url_or_recorded_responses(spark, tmp_path):
    with pytest.raises(ValueError, match="spark.legwork.search.url"):
        planning.fetch_search_results(spark, str(tmp_path))


def test_configured_service_takes_precedence_over_recorded_responses(spark, empty_dir):
    with settings(spark, {URL_SETTING: "https://search.example/flights"}):
        assert get_configured_source(spark, empty_dir).send == HttpPost(
            "https://search.example/flights"
        )
