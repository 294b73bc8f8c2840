"""Image files as a stream, and posts that meet their pictures in any order."""

import datetime
import json
import os

from images import png
from topicflow.sources.folder import FolderReader


def put(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(f"{folder}/{name.replace('_', '.')}", "wb") as out:
            out.write(content)


def test_small_files_share_tasks_and_batches(scratch):
    watched = f"{scratch}/watched"
    put(watched, **{f"f{i}_png": b"%d" % i for i in range(300)})
    reader = FolderReader(watched, f"{scratch}/lists")
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    batches = [batch for task in tasks for batch in reader.read(task)]
    assert len(tasks) == len(batches) == 2
    assert sorted(c for b in batches for c in b["content"].to_pylist()) == sorted(b"%d" % i for i in range(300))


def by_size():
    """A made-up captioner that answers with the file's size and fails on one."""
    def caption(content, **_):
        if content == FAILS:
            raise RuntimeError("marked input")
        return [f"{len(content)} bytes"]
    return caption


# Made-up pictures and messages.
PICTURE, FAILS = png(1, 1, 0), png(3, 1, 0)


def message(offset, id, file, title="t"):
    value = json.dumps({"document": {"id": id, "img_filename": file, "title": title, "caption_text": "old"}})
    return (b"k", value.encode(), "image-posts", 0, offset, datetime.datetime(2024, 1, 1), 0)
