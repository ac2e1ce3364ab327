from fleetlake.operators.corpus import plain_label
from fleetlake.plans.speakers import speaker_roles


def test_labels_are_trimmed_of_all_white_space(spark):
    labels = spark.createDataFrame([("enable\t",), ("\n Enable",), ("dis able ",)], "label string")
    assert [r[0] for r in labels.select(plain_label(labels.label)).collect()] == ["enable", "enable", "dis able"]


def test_every_fourth_and_fifth_speaker_is_held_out(spark):
    """Made-up speakers; 'é' sorts behind all ASCII letters, and the most takes tie between b and c."""
    takes = {"a": 1, "b": 3, "c": 3, "d": 9, "e": 1, "f": 2, "é": 1}
    rows = [(speaker,) for speaker, n in takes.items() for _ in range(n)]
    found = {r.speaker_id: (r.takes, r.role) for r in speaker_roles(spark.createDataFrame(rows, "speaker_id string")).collect()}
    held_out = {"d", "e"}
    roles = {s: "held out" if s in held_out else "single" if s == "b" else "many" for s in takes}
    assert found == {s: (n, roles[s]) for s, n in takes.items()}
    assert speaker_roles(spark.createDataFrame([], "speaker_id string")).count() == 0
