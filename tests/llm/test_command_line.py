import pytest

from tests.llm.support import read_table_rows
from tillsight.llm.__main__ import COMMANDS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert {job.__name__ for job in COMMANDS} <= set(capsys.readouterr().out.split())


def test_writes_result_to_output_path(spark, small_dir, tmp_path):
    main(
        ["url_verdicts", small_dir, "--output", str(tmp_path / "verdicts.parquet")],
        spark,
    )
    assert sorted(read_table_rows(tmp_path, "verdicts", "page_id")) == sorted(
        read_table_rows(small_dir, "pages", "page_id")
    )
