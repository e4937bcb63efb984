"""How much of a dialogue tree a task holds at once. The files are made up."""

from __future__ import annotations

from parley.sources import dialog_files


def test_short_and_empty_files_are_handed_on_in_small_frames():
    sizes = [0] * 9000 + [5 << 20] + [3000] * 3000
    frames = list(dialog_files._frames((str(i), 0, 1, bytes(n), False) for i, n in enumerate(sizes)))
    assert [rel for frame in frames for rel in frame["rel"]] == [str(i) for i in range(len(sizes))]
    assert max(len(frame) for frame in frames) <= 4096
    assert max(sum(map(len, frame["data"])) for frame in frames) <= (5 << 20) + dialog_files.FRAME_BYTES
