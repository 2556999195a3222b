"""Classifier jobs on example questions and pictures. Pictures are made up for the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from plover.plans import intents


def png(pixels: np.ndarray, filters: list[int], kind: int = 2) -> bytes:
    """A PNG whose lines use the given filters in turn."""
    height, width, channels = pixels.shape
    wide = np.zeros((height + 1, width + 1, channels), np.int64)
    wide[1:, 1:] = pixels
    left, up, corner = wide[1:, :-1], wide[:-1, 1:], wide[:-1, :-1]
    far = [abs(left + up - corner - x) for x in (left, up, corner)]
    nearest = np.where((far[0] <= far[1]) & (far[0] <= far[2]), left, np.where(far[1] <= far[2], up, corner))
    guesses = [0 * left, left, up, (left + up) // 2, nearest]
    lines = b""
    for y in range(height):
        f = filters[y % len(filters)]
        lines += bytes([f]) + ((pixels[y] - guesses[f][y]) % 256).astype(np.uint8).tobytes()
    chunk = lambda name, body: struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    header = struct.pack(">IIBBBBB", width, height, 8, kind, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


def test_intent_replies(spark, odd, tmp_path):
    got = intents.intent_reply_job(spark, odd, str(tmp_path)).collect()
    rows = [r for r in spark.read.parquet(f"{odd}/intent_examples.parquet").collect() if r.text is not None and r.intent is not None]
    answers: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: -r.example_id):
        answers[r.intent.strip().lower()] = r.answer if r.answer is not None else answers.get(r.intent.strip().lower(), "")
    assert len(got) == -(-len(rows) // 5)
    assert all(r.answer == answers[r.predicted] for r in got)
    assert {r.example_id: r.actual for r in got}.items() <= {r.example_id: r.intent.strip().lower() for r in rows}.items()
    assert sum(r.actual == r.predicted for r in got) >= 0.8 * len(got)
    assert {r.intent: r.answer for r in spark.read.parquet(str(tmp_path / "answer_book")).collect()} == answers
