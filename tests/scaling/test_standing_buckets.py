from types import SimpleNamespace

import pandas as pd

from halfstar.streaming import standing


def test_single_state_update_emits_deltas_for_all_pairs_in_bucket():
    state = SimpleNamespace(exists=False)
    state.update = lambda records: vars(state).update(exists=True, get=records)

    def process_events(*events):
        batch = pd.DataFrame(
            events,
            columns=["user_id", "movie_id", "has_time", "time", "event_id", "rating"],
        )
        deltas = standing._update_state_and_emit_deltas(
            (0,), [batch.assign(has_user=True, has_movie=True)], state
        )
        return [
            tuple(row)
            for pdf in deltas
            for row in pdf[["user_id", "movie_id", "n", "stars"]].to_numpy()
        ]

    first_batch = (
        (1, 1, True, 5, 1, 2.0),
        (1, 1, True, 5, 2, 3.0),
        (1, 2, True, -9, 3, 4.0),
        (2, 1, False, 0, 4, 1.0),
    )
    assert process_events(*first_batch) == [
        (1, 1, 1, 3.0),
        (1, 2, 1, 4.0),
        (2, 1, 1, 1.0),
    ]
    assert process_events(*first_batch) == []
    stale_event = (1, 2, False, 0, 5, 0.5)
    update_event = (2, 1, True, -1, 0, 5.0)
    insert_event = (0, 7, True, 1, 6, 2.5)
    assert process_events(stale_event, update_event, insert_event) == [
        (0, 7, 1, 2.5),
        (2, 1, 0, 4.0),
    ]
