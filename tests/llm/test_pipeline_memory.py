"""Tests that a pipeline stage releases freed driver memory to the OS."""

import mmap
from pathlib import Path

import corpus_pipeline


def get_rss_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 1e6


def test_stage_releases_memory_to_os_after_model_fit(spark, monkeypatch):
    rss_peaks_mb = []

    def fake_fit(*_):
        """Allocate 200 MB and retain 1%, fragmenting the heap so it can't simply shrink."""
        buffers = [bytearray(b"x") * 20_000 for _ in range(10_001)]
        rss_peaks_mb.append(get_rss_mb())
        return buffers[::100]

    monkeypatch.setattr(corpus_pipeline.corpus, "toxicity_model", fake_fit)
    monkeypatch.setattr(
        corpus_pipeline.toxicity, "drop_toxic", lambda docs, model: model
    )
    model = dict(corpus_pipeline.STAGES)["toxicity"](spark, spark.range(1), "")
    assert len(model) == 101 and get_rss_mb() < rss_peaks_mb[0] - 150
