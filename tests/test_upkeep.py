"""Repaired and erased posts: what is published or kept, and that a second run finds nothing more."""
from topicflow.plans import upkeep
from topicflow.plans.classification import select_model, training_job
from topicflow.operators.classifier import load_model
from topicflow.session import read_table


def test_erasing_removes_all_rows_of_a_post_and_no_others(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    stores = {s: read_table(spark, tables, s) for s in upkeep.STORES}
    gone = stores["archive"].select("id").distinct().orderBy("id").limit(3)
    report = {(r.store, r.id): r.rows for r in upkeep.erase(stores, gone, f"{scratch}/new").collect()}
    assert {i for s, i in report if s == "archive"} == {r.id for r in gone.collect()}
    kept = {s: read_table(spark, f"{scratch}/new", s) for s in stores}
    for store, before in stores.items():
        assert before.count() - kept[store].count() == sum(n for (s, _), n in report.items() if s == store)
        assert kept[store].exceptAll(before).count() == 0
    assert upkeep.erase(kept, gone, f"{scratch}/again").count() == 0


def test_the_chosen_model_is_the_saved_one(spark, data_dir, scratch):
    archive, taxonomy = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("archive", "taxonomy"))
    rows = select_model(archive, taxonomy, f"{scratch}/selected", reg_params=(0.0, 0.1)).collect()
    assert [r.reg_param for r in rows] == [0.0, 0.1] and sum(r.chosen for r in rows) == 1
    assert all(r.train_rows + r.validation_rows == archive.count() for r in rows)
    best = next(r for r in rows if r.chosen)
    assert best.accuracy == max(r.accuracy for r in rows)
    assert load_model(f"{scratch}/selected").stages[-1].models[0].getRegParam() == best.reg_param
    assert rows[0].accuracy == training_job(archive, taxonomy, f"{scratch}/live").first().accuracy
