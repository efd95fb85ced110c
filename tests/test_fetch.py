"""Polling: request numbering and the pluggable transport."""

from __future__ import annotations


from stratus.sources import fetch as FX


def echo_transport():
    """A stand-in service: 200 with a made-up body naming the city, 404 for odd ids.

    Built inside a function so that it is shipped to the workers by value.
    """

    def answer(city_id):
        if city_id % 2:
            return 404, '{"cod": "404"}'
        return 200, '{"id": %d}' % city_id

    return answer


def test_each_round_polls_every_entry_in_list_order(spark):
    targets = spark.createDataFrame(
        [(10, 5), (3, 8), (7, 8), (40, 2)], "position long, city_id long"
    )
    got = FX.fetch_observations(targets, echo_transport(), rounds=2, first_seq=101, partitions=3)
    rows = sorted(got.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(101, 109))
    assert [r.request_key for r in rows] == ["8", "8", "5", "2"] * 2
    assert [r.status_code for r in rows] == [200, 200, 404, 200] * 2
    assert rows[0].body == '{"id": 8}'
    assert all(r.fetched_at is not None for r in rows)


def test_empty_poll_list_fetches_nothing(spark):
    targets = spark.createDataFrame([], "position long, city_id long")
    assert FX.fetch_observations(targets, echo_transport()).count() == 0


def test_sparse_positions_number_without_overflow(spark):
    targets = spark.createDataFrame(
        [(-(2**62), 4), (2**62, 6)], "position long, city_id long"
    )
    got = FX.poll_requests(targets, rounds=3, first_seq=1).orderBy("seq").collect()
    assert [(r.seq, r.round, r.city_id) for r in got] == [
        (1, 0, 4), (2, 0, 6), (3, 1, 4), (4, 1, 6), (5, 2, 4), (6, 2, 6)
    ]
