"""Jobs run from the command line write where they are told to."""

from __future__ import annotations

import os

import pytest
from trackflow import cli


def test_batch_transform_writes_to_a_chosen_folder_and_date(spark, data_root, tmp_path):
    out = str(tmp_path / "transformed")
    cli.main(["batch_transform_parquet", os.path.join(data_root, "sf0.001"), "--set", f"out_dir={out}", "--set", "run_date=2024-05-06"])
    assert sorted(os.listdir(out)) == ["albums_data", "artists_data", "songs_data"]
    assert "dt=2024-05-06" in os.listdir(os.path.join(out, "songs_data"))


@pytest.mark.parametrize("given", [[], ["--set", "nonsense=1"]])
def test_missing_and_unknown_arguments_are_named(given, capsys):
    with pytest.raises(SystemExit):
        cli.main(["playlist_item_counts", "/nowhere", *given])
    assert "out_dir" in capsys.readouterr().err
