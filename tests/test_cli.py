"""The command-line jobs, run in-process on the small tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from amity.__main__ import main
from amity.sources import sinks
from tests.compare import assert_same_bag
from tests.conftest import duck_for


def test_build_mutual_pairs_and_reach(spark, small_dir, capsys):
    from amity.plans import reference_sql as ref

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "mutual")
    assert main(["build-mutual-pairs", f"{small_dir}/follow_lines.parquet", out]) == 0
    assert_same_bag(sinks.read_pairs_text(spark, out), duck_for(small_dir), ref.MUTUAL_PAIRS_SQL)
    work = os.path.join(tempfile.mkdtemp(prefix="cli-"), "reach")
    main(["reach", f"{small_dir}/follow_lines.parquet", "41", "3", work])
    main(["count-seen", f"{work}/seen"])
    printed = capsys.readouterr().out.split()
    want = duck_for(small_dir).execute(ref.REACH_COUNT_SQL).fetchall()[0][0]
    assert printed[printed.index("reached:") + 1] == str(want)
    assert printed[printed.index("seen:") + 1] == str(want)


def test_hop_and_count_share_the_default_visited_set(spark, small_dir, capsys, tmp_path):
    main(["load-adjacency", f"{small_dir}/pair_lines.parquet", str(tmp_path / "table"), "41"])
    main(["count-seen"])
    assert capsys.readouterr().out.split()[-1] == "1"
    main(["expand-one-hop", f"{small_dir}/friend_lists.parquet", f"{small_dir}/start_lines.parquet", str(tmp_path / "next")])
    main(["count-seen"])
    assert int(capsys.readouterr().out.split()[-1]) > 1


def test_a_text_sample_is_an_input_again(spark, tmp_path):
    # Made-up follow files: every user follows the next one back and forth.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "follows.txt").write_text("".join(f"{i},{i ^ 1}\n" for i in range(2000)))
    main(["sample-lines", str(tmp_path / "in"), str(tmp_path / "sample"), "90", "--seed", "1"])
    main(["build-mutual-pairs", str(tmp_path / "sample"), str(tmp_path / "pairs")])
    assert 700 < sinks.read_pairs_text(spark, str(tmp_path / "pairs")).count() < 900


def test_picks_and_keyed_samples_of_text_files_follow_the_seed(spark, tmp_path):
    from amity.plans.samples import keyed_follow_sample, pick_random_users_job

    # Made-up follow files without repeats.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "follows.txt").write_text("".join(f"{i},{i + 1}\n" for i in range(2000)))
    picks = [pick_random_users_job(spark, str(tmp_path / "in"), str(tmp_path / f"p{s}"), 5, s).collect() for s in (1, 2, 3)]
    assert len({tuple(r.id for r in p) for p in picks}) == 3
    for seed in (1, 2, 3):
        assert 140 < keyed_follow_sample(spark, str(tmp_path / "in"), 10.0, seed).count() < 260


def test_sample_lines_rejects_bad_percentages():
    with pytest.raises(ValueError):
        main(["sample-lines", "in", "out", "101"])
