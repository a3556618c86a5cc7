from halfstar import streaming
from halfstar.sources.releases import list_published_releases
from tests.awkward import FEED_START
from tests.support import add_table_file, build_arrow_table, write_tables


def test_requests_and_events_are_deduplicated_and_joined_across_batches(
    spark, tmp_path
):
    job = streaming.stream_request_outcomes
    output_dir = str(tmp_path / "out")
    events = [(event_id, 1, 2, 4.0, 1000, FEED_START) for event_id in range(2)]
    requests = [(request_id, 1, 2, 900) for request_id in range(2)]
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 2, 3.0, 0)],
        rating_feed=events[:1] * 2,
        score_requests=requests[:1],
    )
    job(spark, data_dir, output_dir)
    add_table_file(data_dir, "rating_feed", build_arrow_table("rating_feed", events))
    add_table_file(
        data_dir, "score_requests", build_arrow_table("score_requests", requests)
    )
    matches = job(spark, data_dir, output_dir).select("request_id", "event_id")
    assert sorted(matches.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert [
        release.read("arrivals").count()
        for release in list_published_releases(spark, output_dir)
    ] == [2, 2]
