"""The model in service: streamed scores equal scores of the whole table, also after a
stop, and retraining goes on where it ended."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from convspark.functions.numeric import row_log_loss
from convspark.plans import serving
from convspark.sources.tables import raw_test_clicks
from tests.compare import data_dir


def pairs(df):
    return {r["instance_id"]: r["predicted_score"] for r in df.collect()}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("served"))
    assert serving.stored_model(spark, folder) is None
    serving.store_model(spark, data_dir("sf0.01"), folder)
    return folder


def test_streamed_scores_equal_those_of_the_table(spark, model, tmp_path):
    path = data_dir("sf0.01")
    clicks = pd.read_parquet(f"{path}/test_clicks.parquet")
    # The same click under another id, to be scored alike.
    twin = clicks.iloc[[0]].assign(instance_id=-5)
    parts = [clicks.iloc[i::4] for i in range(4)] + [twin]
    source, root = tmp_path / "clicks", str(tmp_path / "out")
    source.mkdir()
    for i in (3, 1):
        parts[i].to_parquet(source / f"{i}.parquet", index=False)
    first = serving.score_stream(spark, str(source), model, root, max_files=1)
    assert first.count() == len(parts[3]) + len(parts[1])
    for i in (0, 4, 2):
        parts[i].to_parquet(source / f"{i}.parquet", index=False)
    out = serving.score_stream(spark, str(source), model, root)
    assert out.count() == len(clicks) + 1
    found = pairs(out)
    assert found.pop(-5) == found[int(clicks.instance_id.iloc[0])]
    whole = pairs(serving.stored_model(spark, model)(raw_test_clicks(spark, path)))
    assert found == pytest.approx(whole, abs=1e-12)
    rate = spark.read.parquet(f"{path}/click_log.parquet").dropDuplicates(["instance_id"]).agg(F.avg("is_trade")).first()[0]
    assert rate / 2 < sum(found.values()) / len(found) < 2 * rate
    assert all(0 < p < 1 for p in found.values()) and len(set(found.values())) > 100


def test_retraining_goes_on_after_the_last_day(spark, tmp_path):
    log = pd.read_parquet(f"{data_dir('sf0.01')}/click_log.parquet")
    day = log.context_timestamp // 86400
    early, late = tmp_path / "early", tmp_path / "late"
    for folder, rows in ((early, log[day <= day.min() + 3]), (late, log)):
        folder.mkdir()
        rows.to_parquet(folder / "click_log.parquet", index=False)
    root = str(tmp_path / "models")
    begun = serving.daily_retraining(spark, str(early), root).orderBy("day").collect()
    resumed = serving.daily_retraining(spark, str(late), root).orderBy("day").collect()
    once = serving.daily_retraining(spark, str(late)).orderBy("day").collect()
    assert begun == resumed[:len(begun)] and len(begun) == 3 and len(once) == day.nunique() - 1
    for a, b in zip(resumed, once):
        assert (a.day, a.rows, a.replaced, a.serving_day) == (b.day, b.rows, b.replaced, b.serving_day)
        assert a.new_loss == pytest.approx(b.new_loss, rel=1e-6)
    assert once[0].serving_loss is None and once[0].replaced
    assert all(r.replaced == (r.new_loss < r.serving_loss) for r in once[1:])
    last = log[day == day.max()].drop_duplicates("instance_id").is_trade
    rate = log[day < day.max()].drop_duplicates("instance_id").is_trade.mean()
    constant = spark.createDataFrame([(int(y),) for y in last], "y int").agg(
        F.avg(row_log_loss(F.lit(float(rate)), F.col("y")))).first()[0]
    assert once[-1].new_loss < constant
