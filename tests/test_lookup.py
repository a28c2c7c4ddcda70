"""Name lookups give the same keys whether the dimension is broadcast or the
join is shuffled with its hot names split over salts."""

from __future__ import annotations

from crease.operators.lookup import lookup_key


def test_salted_lookup_equals_broadcast_lookup(spark):
    # Made-up lines: one name on 40% of them, a padded name, a NULL and an unknown name.
    names = [f"Player {i:03d}" for i in range(100)]
    lines = []
    for i in range(6000):
        if i % 5 < 2:
            name = "Player 007"
        elif i % 97 == 0:
            name = None
        elif i % 89 == 0:
            name = " Player 001"
        elif i % 83 == 0:
            name = "Nobody"
        else:
            name = names[i % 100]
        lines.append((i, name))
    df = spark.createDataFrame(lines, "line_no LONG, batter STRING").repartition(7)
    dim = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                "player_id INT, player_name STRING")
    broadcast = lookup_key(df, "batter", dim, "player_name", "player_id", "batsman_id", 100)
    salted = lookup_key(df, "batter", dim, "player_name", "player_id", "batsman_id", 100,
                        limit=0, hot_rows=300)
    got_b = sorted(tuple(r) for r in broadcast.collect())
    got_s = sorted(tuple(r) for r in salted.collect())
    assert got_b == got_s
    assert len(got_s) == len(lines)
    by_line = dict((r[0], r[2]) for r in got_s)
    assert by_line[0] == 8 and by_line[89] is None and by_line[97] is None
    assert salted.columns == ["line_no", "batter", "batsman_id"]


def test_hot_names_may_be_counted_on_a_larger_frame(spark):
    lines = [(i, "Hot" if i % 2 else f"P{i % 7}") for i in range(2000)]
    df = spark.createDataFrame(lines, "line_no LONG, batter STRING")
    wider = df.unionByName(df)
    dim = spark.createDataFrame([(1, "Hot")] + [(i + 2, f"P{i}") for i in range(7)],
                                "player_id INT, player_name STRING")
    plain = lookup_key(df, "batter", dim, "player_name", "player_id", "batsman_id", 8)
    salted = lookup_key(df, "batter", dim, "player_name", "player_id", "batsman_id", 8,
                        limit=0, hot_rows=100, hot_source=wider)
    assert sorted(tuple(r) for r in plain.collect()) == sorted(tuple(r) for r in salted.collect())
