"""The audit of a plain folder of files, whatever their names and subfolders."""

import datetime as dt
import os
from collections import Counter

from benefit_audit.plans import jobs
from benefit_audit.sources import folders

from . import brute_force, inputs, xlsx_writer
from .test_small_cases import DENTAL, LEDGER, UNIMED

UTC = dt.timezone.utc


def workbook(sheet, rows):
    return xlsx_writer.workbook({sheet: {n: {i: v for i, v in enumerate(r, 1) if v is not None} for n, r in rows.items()}})


def uploads():
    """``path, arrived_at, content`` of two cycles, with names that file listings like to hide."""
    dental, unimed, ledger = workbook("bradesco", DENTAL), workbook("unimed", UNIMED), workbook("total", LEDGER)
    at = lambda ms: dt.datetime(2026, 4, 2, 9, 0, 0, ms * 1000 + 999, tzinfo=UTC)
    first, second = "/intake/org0000001/2026-03", "/intake/org_2/2026-04"
    return [
        (f"{first}/u1/descontos proventos 50%+é.xlsx", at(1), ledger),
        (f"{first}/u2/_bradesco dental.xlsx", at(2), dental),
        (f"{first}/u3/unimed.xlsx", at(3), unimed),
        # Equal times: the greater path wins, though it is no workbook.
        (f"{first}/u4/.unimed", at(3), b"made-up bytes"),
        (f"{second}/u5/~$DESCONTOS proventos.pdf", at(1), ledger),
        (f"{second}/u6/fatura_unimed.xlsx", at(5), unimed),
        (f"{second}/u7/fatura_unimed.xlsx", at(4), b""),
    ]


def store(folder, files, place):
    for n, (path, arrived_at, content) in enumerate(files):
        where = os.path.join(folder, place(n))
        os.makedirs(where, exist_ok=True)
        with open(os.path.join(where, folders.upload_name(arrived_at, path)), "wb") as out:
            out.write(content)


def test_a_folder_gives_the_audit_of_its_files(spark, tmp_path):
    files = uploads()
    store(tmp_path / "a", files, lambda n: "")
    store(tmp_path / "b", files[::-1], lambda n: f"x/run_id={n}/y")
    intake = [
        {"file_id": n, "run_id": run, "path": p, "file_name": p.rsplit("/", 1)[1], "arrived_at": t.replace(microsecond=t.microsecond // 1000 * 1000), "content": c}
        for n, ((p, t, c), run) in enumerate(zip(files, ["org0000001_032026"] * 4 + ["org_2_042026"] * 3))
    ]
    want, errors = brute_force.audit(intake, inputs.grids_of(intake))
    assert {e[:2] for e in errors} == {("org0000001_032026", "unimed")} and {r[0] for r in want} == {f["run_id"] for f in intake}
    assert Counter(map(tuple, jobs.audit_workbook_folder(spark, str(tmp_path / "a")).collect())) == Counter(want)
    found = lambda name: sorted(tuple(r)[1:] for r in folders.read_uploads(spark, str(tmp_path / name)).collect())
    assert found("a") == found("b")


def test_files_under_other_names_count_as_they_lie(spark, tmp_path):
    place = tmp_path / "intake" / "org7" / "2026-05" / "u1"
    place.mkdir(parents=True)
    (place / "unimed 05.xlsx").write_bytes(b"made-up bytes")
    os.utime(place / "unimed 05.xlsx", (1_780_000_000, 1_780_000_000))
    (tmp_path / "notes.txt").write_bytes(b"in no cycle")
    (found,) = folders.read_uploads(spark, str(tmp_path)).collect()
    assert (found.run_id, found.file_name, found.path) == ("org7_052026", "unimed 05.xlsx", found.stored)
    assert found.arrived_at == dt.datetime.fromtimestamp(1_780_000_000)
