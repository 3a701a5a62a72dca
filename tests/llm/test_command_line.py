import pyarrow.parquet as pq

from saltwing.llm.__main__ import main


def test_cli_runs_job_by_name_and_writes_all_rows(spark, sample, tmp_path):
    main(["shard_manifest", sample, str(tmp_path / "manifest")])
    assert len(pq.read_table(tmp_path / "manifest")) == len(
        pq.read_table(f"{sample}/documents.parquet")
    )
