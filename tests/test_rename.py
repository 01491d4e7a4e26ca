"""Renaming pictures in real folders, also when a task stops in between and runs again."""

import os

import pytest

from tidemark.plans import share
from tidemark.sinks import rename

#: Name, and when the file was written; what it holds is its name.
FILES = [("007.jpg", 5), ("7.png", 9), ("8.JPG", 3), ("9.JPG", 8), ("9.jpg", 2), ("10.JPG", 4), ("10.jpg", 4),
         ("11.", 1), ("012.gif", 6), ("13.jpg", 1), ("x.jpg", 1), ("١٤", 7), ("14.txt", 1)]


def fill(folder):
    os.makedirs(os.path.join(folder, "12.gif"))
    for name, at in FILES:
        with open(os.path.join(folder, name), "w") as f:
            f.write(name)
        os.utime(os.path.join(folder, name), (at, at))


def held(folder):
    """What each file holds, by name."""
    return {n: open(os.path.join(folder, n)).read() for n in os.listdir(folder) if n != "12.gif"}


def test_pictures_get_the_names_of_their_links(spark, scratch):
    folder = os.path.join(scratch, "share")
    fill(folder)
    folders = spark.createDataFrame([("/a", folder)], "root string, path string")
    before = held(folder)
    want = {(8, "8.JPG", "8.jpg", "renamed"), (9, "9.JPG", "9.jpg", "swapped"), (10, "10.JPG", "10.jpg", "taken"),
            (11, "11.", "11", "renamed"), (12, "012.gif", "12.gif", "taken"), (14, "١٤", "14", "renamed")}
    planned = share.repair_image_links(spark, folders)
    assert {tuple(r)[1:5] for r in planned.collect()} == want and held(folder) == before
    done = share.repair_image_links(spark, folders, dry_run=False)
    assert {tuple(r)[1:5] for r in done.collect()} == want
    after = held(folder)
    assert sorted(after.values()) == sorted(before.values())
    changed = {n: was for n, was in after.items() if n != was}
    assert changed == {"8.jpg": "8.JPG", "9.jpg": "9.JPG", "9.JPG": "9.jpg", "11": "11.", "14": "١٤"}
    assert os.stat(os.path.join(folder, "9.jpg")).st_mtime == 8
    left = share.repair_image_links(spark, folders, dry_run=False)
    assert {(r["product_id"], r["status"]) for r in left.collect()} == {(10, "taken"), (12, "taken")}


@pytest.mark.parametrize("fails_at", range(1, 5))
def test_an_exchange_goes_on_where_it_stopped(scratch, monkeypatch, fails_at):
    fill(scratch)
    real, calls = os.rename, []

    def stop(a, b):
        calls.append(a)
        if len(calls) == fails_at:
            raise OSError("the task ends here")
        real(a, b)

    monkeypatch.setattr(os, "rename", stop)
    for _ in range(3):
        try:
            rename.exchange(scratch, "9.JPG", "9.jpg", 8_000_000)
        except OSError:
            pass
    after = held(scratch)
    assert (after["9.jpg"], after["9.JPG"]) == ("9.JPG", "9.jpg") and len(after) == len(FILES)


def test_errors_are_recorded(spark, scratch):
    plan = spark.createDataFrame([("/a", f"{scratch}/none", 1, "01.jpg", "1.jpg", None, "renamed")], rename.PLAN)
    out = rename.rename_files(plan, os.path.join(scratch, "work"), dry_run=False).first()
    assert out["status"] == "error" and "01.jpg" in out["error"]
