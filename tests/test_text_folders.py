"""Field types of headerless text files made up for the test."""

from skein.sources.textfiles import infer_field_types


def test_field_types_and_files_that_disagree(spark, tmp_path):
    files = {
        "a": "2026-01-05\t12\tx\n2026-02-28\t-7\n",
        "b": "2026-01-06\t9223372036854775808\t5\n",
        "c": "2026-02-30\t3\t\n",
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.txt").write_text(text)
    got = {tuple(r) for r in infer_field_types(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", 1, 2, "date", "date", True),
        ("b", 1, 1, "date", "date", True),
        ("c", 1, 1, "string", "date", False),
        ("a", 2, 2, "bigint", "bigint", True),
        ("b", 2, 1, "string", "bigint", False),
        ("c", 2, 1, "bigint", "bigint", True),
        ("a", 3, 1, "string", "string", True),
        ("b", 3, 1, "bigint", "string", False),
        ("c", 3, 1, "string", "string", True),
    }
