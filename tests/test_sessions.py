"""Sessions of made-up users: pauses, midnight, repeated and late lines."""

from datetime import datetime, timedelta

from marketops.operators.sessions import user_sessions

START = datetime(2026, 3, 1, 23, 0)


def lines(spark, rows):
    return spark.createDataFrame([(i, user, START + timedelta(seconds=s) if s is not None else None, status)
                                  for i, user, s, status in rows], "log_id long, user_id long, timestamp timestamp_ntz, status string")


def test_sessions_end_after_a_longer_pause_only(spark):
    logs = lines(spark, [(1, 7, 0, "success"), (2, 7, 1800, "failure"), (2, 7, 1800, "failure"), (3, 7, 3600, None),
                         (4, 7, 5401, "failure"), (5, 7, 5401, "Failure"), (6, None, 0, "failure"), (7, 7, None, "failure"), (8, 9, 50, "success")])
    found = sorted(tuple(r) for r in user_sessions(logs).collect())
    at = [START + timedelta(seconds=s) for s in (0, 3600, 5401, 50)]
    assert found == [(7, at[0], at[1], 3, 1), (7, at[2], at[2], 2, 1), (9, at[3], at[3], 1, 0)]
    assert user_sessions(logs.limit(0)).count() == 0


def test_a_session_over_several_days_stays_whole(spark):
    logs = lines(spark, [(i, 12, i * 1500, "success") for i in range(200)])
    assert [tuple(r)[3:] for r in user_sessions(logs.repartition(5)).collect()] == [(200, 0)]
