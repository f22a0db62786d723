"""Survey years taken in one by one give the same statistics as a build from all observations."""

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.plans import offline, survey
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table


def _close(got, want, keys):
    got, want = ({tuple(r[k] for k in keys): r for r in rows} for rows in (got, want))
    assert got.keys() == want.keys() and got
    for key, row in got.items():
        for name in ("temp_mean", "temp_std", "sal_mean", "sal_std", "oxygen_mean", "oxygen_std"):
            a, b = row[name], want[key][name]
            assert (a is None and b is None) or abs(a - b) <= 1e-4 + 1e-9, (key, name, a, b)


def test_editions_match_sql(spark, sf_dir, duck):
    assert_same_rows(survey.survey_year_update(spark, sf_dir), duck, survey.SURVEY_YEAR_UPDATE_SQL)


def test_years_that_arrive_apart_and_again(spark, small_dir):
    obs, zones = offline.observations(spark, small_dir), read_table(spark, small_dir, "sea_zones")
    year, place = F.year("ts"), new_run_dir(spark, "survey-test")
    survey.add_years(spark, place, obs.where(year < 1990).withColumn("temp_c", F.col("temp_c") + 1), zones)  # to be replaced
    survey.add_years(spark, place, obs.where(year >= 1990), zones)
    survey.add_years(spark, place, obs.where(year < 1990), zones)
    sums = survey.current_sums(spark, place)
    last = survey.ps.baseline_editions(sums).where(F.col("year") == obs.agg(F.max(year)).first()[0])
    _close(last.collect(), offline.global_baselines(spark, small_dir).collect(), ["month"])
    zone_rows = offline.zone_baselines(spark, small_dir).where("source <> 'global'")
    one_value = survey.zone_month_statistics(sums).fillna(1e-6)  # how baselines write a missing deviation
    _close(one_value.collect(), zone_rows.collect(), ["zone_key", "month"])
    # The history writes these where a month has a single value.
    nearest = survey.zone_year_statistics(sums).fillna({"temp_std": 1.0, "sal_std": 0.3, "oxygen_std": 0.7})
    _close(nearest.collect(), offline.build_zone_history(spark, small_dir).collect(), ["zone_key", "year", "month"])
