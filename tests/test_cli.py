from gleaner.__main__ import main, parse_params


def test_parse_params():
    assert parse_params(["year=2002", 'measure="gdpPercap"', "name=plain", 'patterns=["/a/", "/b/"]']) == {
        "year": 2002, "measure": "gdpPercap", "name": "plain", "patterns": ["/a/", "/b/"]}


def test_run_job_to_folder(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/means"
    main(["gleaner.plans.indicators:continent_indicator_mean", "--data", f"{data_root}/odd",
          "--param", "year=2002", "--param", 'measure="pop"', "--out", out])
    got = spark.read.parquet(out)
    assert got.columns == ["continent", "mean_value", "n_values"] and got.count() > 0
