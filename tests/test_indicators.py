import pytest
from pyspark.sql import functions as F

from gleaner.plans import indicators as ind
from tests.oracle import assert_same

CASES = [
    (ind.continent_indicator_mean, ind.CONTINENT_MEAN_LIFE_EXPECTANCY_2007_SQL),
    (ind.country_population_trend, ind.FIRST_COUNTRY_POPULATION_SQL),
    (ind.country_dropdown_options, ind.COUNTRY_OPTIONS_SQL),
    (ind.indicator_table_page, ind.INDICATOR_FIRST_PAGE_SQL),
    (ind.indicator_scatter_series, ind.SCATTER_SERIES_2007_SQL),
    (ind.indicator_box_select, ind.BOX_SELECTION_SQL),
    (ind.indicator_lasso_select, ind.LASSO_SELECTION_SQL),
    (ind.indicator_hover_lookup, ind.NEAREST_POINT_SQL),
    (ind.indicator_selection_toggle, ind.SELECTION_TOGGLE_SQL),
    (ind.indicators_describe_numeric, ind.INDICATOR_NUMERIC_SUMMARY_SQL),
    (ind.indicators_csv_roundtrip, ind.INDICATORS_WITHOUT_NAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_pages_partition_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    total = ind.indicators(spark, data_dir).count()
    seen = 0
    page = 0
    while True:
        n = ind.indicator_table_page(spark, data_dir, page=page, page_size=64).count()
        if n == 0:
            break
        seen += n
        page += 1
    assert seen == total


def test_lasso_rectangle_equals_box_inside(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rect = [(1000.0, 50.0), (10000.0, 50.0), (10000.0, 70.0), (1000.0, 70.0)]
    lasso = ind.indicator_lasso_select(spark, data_dir, rect)
    box = ind.indicator_box_select(spark, data_dir, (1000.0, 10000.0), (50.0, 70.0))
    inner = (F.col("gdpPercap") > 1000) & (F.col("gdpPercap") < 10000) & (F.col("lifeExp") > 50) & (F.col("lifeExp") < 70)
    a = sorted(lasso.filter(inner).select("country", "year").collect())
    b = sorted(box.filter(inner).select("country", "year").collect())
    assert a == b


def test_toggle_twice_is_identity(spark, data_root):
    from gleaner.operators.charts import toggle_selection
    df = ind.indicators(spark, f"{data_root}/sf0.01").filter("year = 2007")
    s = df.filter("lifeExp >= 70").select("country", "year")
    c = df.filter("gdpPercap >= 10000").select("country", "year")
    twice = toggle_selection(toggle_selection(s, c, ["country", "year"]), c, ["country", "year"])
    assert sorted(twice.collect()) == sorted(s.distinct().collect())


def test_cleared_country_gives_no_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert ind.country_population_trend(spark, data_dir, None).count() == 0
    assert ind.country_population_trend(spark, data_dir, "No Such Country").count() == 0
