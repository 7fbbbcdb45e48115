"""Reports run from the command line with their parameters."""

from __future__ import annotations

import pytest

from shoplens.__main__ import main
from shoplens.operators import ads, sequences
from shoplens.plans import queries as q
from shoplens.sources import tables
from tests.conftest import rows_of_spark, sf_dir

BASE = sf_dir("sf0.001")


def test_page_conversion_with_bounds(spark, tmp_path):
    out = str(tmp_path / "conversion")
    main(["page_conversion", BASE, "--out", out, "--start-age", "30", "--end-age", "50", "--page-flow", "1,2,3"])
    want = sequences.page_conversion(tables.actions(spark, BASE), tables.users(spark, BASE), flow=[1, 2, 3],
                                     start_age=30, end_age=50)
    got = rows_of_spark(spark.read.parquet(out))
    assert got and got == rows_of_spark(want) != rows_of_spark(q.page_conversion(spark, BASE))


def test_ban_threshold(spark, tmp_path):
    out = str(tmp_path / "bans")
    main(["ad_click_blacklist", BASE, "--out", out, "--ban-threshold", "5"])
    want = ads.detect_bans(ads.decode_clicks(tables.ads_log(spark, BASE)), tables.ad_blacklist(spark, BASE), 5)
    got = rows_of_spark(spark.read.parquet(out))
    assert got and got == rows_of_spark(want)


def test_options_that_do_not_fit_are_refused(capsys):
    for words in (["page_views", BASE, "--start-age", "30"], ["stream", BASE, "--topic", "clicks"]):
        with pytest.raises(SystemExit):
            main(words)
    assert "stream needs" in capsys.readouterr().err
