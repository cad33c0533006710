from lodgestar.llm import __main__ as cli
from tests.support import read_rows


def test_writes_query_result_to_output_path(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "token_counts",
            "--sources",
            sample_dir,
            "--output",
            str(tmp_path / "counts.parquet"),
        ]
    )
    assert len(read_rows(str(tmp_path), "counts")) == len(
        read_rows(sample_dir, "documents")
    )
