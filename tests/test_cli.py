"""The command line runs the jobs end to end on files it is given."""

from __future__ import annotations

from donorlens.__main__ import _run
from test_edge_csv import EDGE_LINES


def test_load_then_reports(spark, tmp_path, capsys):
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "part-1.csv").write_text("\n".join(EDGE_LINES[:9]) + "\n")
    (exports / "part-2.csv").write_text("\n".join(EDGE_LINES[9:]) + "\n")
    store = str(tmp_path / "store")
    _run(spark, "load", [str(exports), store])
    out = capsys.readouterr().out
    assert "Number of lines processed:17" in out
    assert "Number of errors:5" in out

    _run(spark, "city-sum", [store, str(tmp_path / "sum")])
    _run(spark, "rank", [str(tmp_path / "sum"), str(tmp_path / "ranked")])
    ranked = []
    for part in sorted((tmp_path / "ranked").glob("part-*")):
        ranked += part.read_text().splitlines()
    assert ranked[0] == "257.50\tALBANY"
    assert ranked[-1] == "-5.00\tNOWHERE"
    assert len(ranked) == 6

    _run(spark, "state-counts", [store])
    counts = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert counts == {"CA": "3", "NY": "4", "Null or Empty": "1", "SF": "1", "unknown": "3"}

    _run(spark, "sort-partitioned", [store, str(tmp_path / "sorted")])
    lines = []
    for part in sorted((tmp_path / "sorted" / "bucket=2").glob("part-*")):
        lines += part.read_text().splitlines()
    assert [line.split("\t")[1].split(",")[0] for line in lines] == ["d04", "d03", "d02", "d01"]
    assert lines[0].startswith("[state:NY, city:Albany, total:57.5]\t")


def test_every_command_runs(spark, tmp_path, capsys):
    exports = tmp_path / "exports"
    exports.mkdir()
    (exports / "part-1.csv").write_text("\n".join(EDGE_LINES) + "\n")
    store = str(tmp_path / "store")
    _run(spark, "load", [str(exports), store])
    _run(spark, "describe", [store])
    for command in ["list", "state-average", "state-spread", "top-five", "sort", "sort-runs",
                    "sort-grouped"]:
        out = tmp_path / command
        _run(spark, command, [store, str(out)])
        assert any(p.stat().st_size > 0 for p in out.rglob("part-*")), command
    _run(spark, "sample", ["100", store, str(tmp_path / "sample")])
    sampled = [line for p in (tmp_path / "sample").glob("part-*")
               for line in p.read_text().splitlines()]
    assert len(sampled) == 12
    capsys.readouterr()
