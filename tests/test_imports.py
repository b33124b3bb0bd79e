"""Files as downloaded or kept by hand: made-up JSON payloads and a made-up side table."""

import json
import os
import tempfile

from puckline.operators import live
from puckline.plans import import_jobs
from puckline.sources import schemas
from test_examples import _snapshot


def _payload(n, minute, **changes):
    snap = {**_snapshot(n, minute), **changes}
    return json.dumps({"unknown": {"field": 1}, **dict(reversed(snap.items()))}, default=lambda t: t.isoformat(),
                      ensure_ascii=False)


def test_payload_folder_survives_broken_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    whole = _payload(6, 4)
    files = {"old.json": _payload(2, 1), "sub/new.json": whole, "cut.json": whole[:len(whole) // 2],
             "late-cut.json": whole[:-1] + ', "id": 9', "nobody.json": _payload(3, 9, id=None)}
    for name, text in files.items():
        path = os.path.join(folder, "landed", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
    found = import_jobs.load_live_payload_folder(spark, f"{folder}/landed", f"{folder}/aside")
    want = live.with_shot_features(live.snapshot_shots(
        spark.createDataFrame([_snapshot(6, 4)], schemas.LIVE_SNAPSHOTS))).select(*found.columns)
    assert sorted(found.collect()) == sorted(want.collect()) and found.count() == 6
    aside = {os.path.basename(r.source_file): r.reason for r in spark.read.parquet(f"{folder}/aside").collect()}
    assert aside == {"cut.json": "broken_document", "late-cut.json": "broken_document", "nobody.json": "no_game_id"}


def test_side_csv_keeps_text_and_the_last_record(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/sides.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('gamePk,team_name,norm_x,period_1_side\n7,"Québec, ""Nord""\nII",1.5,left\n'
                  '7,"Québec, ""Nord""\nII",, Right \n7,B\\,2.25,N/A\n8,"",-3,""\n8,,4,\n')
    found = {(r.game_id, r.team_name): (r.norm_x, r.period_1_side, r.n_lines)
             for r in import_jobs.load_side_csv(spark, path).collect()}
    assert found == {(7, 'Québec, "Nord"\nII'): (None, " Right ", 2), (7, "B\\"): (2.25, "N/A", 1),
                     (8, ""): (-3.0, "", 1), (8, None): (4.0, None, 1)}
