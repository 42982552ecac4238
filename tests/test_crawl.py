"""What a crawl lists, and what it does with errors."""

from __future__ import annotations

import errno
import os

import pandas as pd
import pytest

from tierscope.sources import crawl


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "root"
    (root / "a" / "b").mkdir(parents=True)
    (root / "other").mkdir()
    (root / "a" / "b" / "_file, 1").write_bytes(b"12345")
    (root / ".hidden").write_bytes(b"")
    os.symlink(root / "a", root / "link-to-directory")
    os.symlink(root / "a" / "b" / "_file, 1", root / "a" / "link-to-file")
    os.symlink(root / "gone", root / "broken-link")
    os.mkfifo(root / "other" / "pipe")
    return str(root)


def test_everything_but_directories_and_links_to_them_is_listed(spark, tree, monkeypatch):
    monkeypatch.setattr(crawl, "CHUNK", 2)
    inventory, errors = crawl.crawl(spark, [tree, f"{tree}/missing", f"{tree}/.hidden"])
    found = {r["path"].removeprefix(tree): r for r in inventory.collect()}
    assert found.keys() == {"/a/b/_file, 1", "/.hidden", "/a/link-to-file", "/broken-link", "/other/pipe"}
    assert found["/a/b/_file, 1"]["size"] == 5 and found["/.hidden"]["size"] == 0
    # A link's own size, not its target's.
    assert found["/broken-link"]["size"] == len(f"{tree}/gone")
    assert all(r["file_type"] == "file" and r["error"] is None and r["access_time"] for r in found.values())
    told = {r["path"].removeprefix(tree): r["error"] for r in errors.collect()}
    assert told.keys() == {"/missing", "/.hidden"} and "No such file" in told["/missing"]


def test_entries_leave_in_chunks(tree, monkeypatch):
    monkeypatch.setattr(crawl, "CHUNK", 2)
    chunks = list(crawl._list_dirs(iter([pd.DataFrame({"path": [tree, f"{tree}/a"]})])))
    assert [len(c) for c in chunks] == [2, 2, 2] and not any("link-to-directory" in p for c in chunks for p in c["path"])


def failing(times: int, number: int):
    """An lstat that fails `times` times before it works."""
    real, left = os.lstat, [times]

    def lstat(path):
        if left[0]:
            left[0] -= 1
            raise OSError(number, os.strerror(number), path)
        return real(path)

    return lstat


@pytest.mark.parametrize("times,number,works", [(2, errno.EIO, True), (3, errno.EIO, False), (1, errno.ENOENT, False)])
def test_transient_errors_are_retried_before_an_error_row(tree, monkeypatch, times, number, works):
    waited = []
    monkeypatch.setattr(crawl.time, "sleep", waited.append)
    monkeypatch.setattr(crawl.os, "lstat", failing(times, number))
    (row,) = next(crawl._stat_files(iter([pd.DataFrame({"path": [f"{tree}/.hidden"]})]))).to_dict("records")
    assert waited == ([2.0, 4.0] if number == errno.EIO else [])
    assert row["path"] == f"{tree}/.hidden"
    if works:
        assert row["size"] == 0 and row["error"] is None and row["file_type"] == "file"
    else:
        assert pd.isna(row["size"]) and pd.isna(row["access_time"]) and row["file_type"] is None and os.strerror(number) in row["error"]


def test_unreadable_directories_are_named(monkeypatch):
    def refuse(path):
        raise PermissionError(errno.EACCES, "refused", path)

    monkeypatch.setattr(crawl.os, "scandir", refuse)
    assert list(crawl._entries("/x")) == [("/x", True, "Permission Denied")]
