"""The corpus pipeline's stages on documents whose ids are NULL or repeat."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from reelrank.workspace import stored


def test_rows_with_null_and_repeated_ids(spark, tmp_path):
    pick = random.Random(5)
    clean = [" ".join(f"{pick.choice('bcdfg')}{pick.getrandbits(20):x}" for _ in range(40)) for _ in range(60)]
    toxic = [f"{t} zorkish zorkish" for t in clean[:20]]  # a made-up insult
    rows = [(i, t, "a") for i, t in enumerate(clean[:20])] + [(100 + i, t, "a") for i, t in enumerate(toxic)]
    spark.createDataFrame([(i, int(i >= 100)) for i, _, _ in rows], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    odd = [(None, clean[20], "a"), (None, clean[21], "a"), (7000, clean[22], "a"), (7000, clean[23], "a")]
    odd += [(None, toxic[0] + " x", "a"), (7000, toxic[1] + " x", "a"), (None, clean[20], "a"), (7000, clean[21], "a")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string").selectExpr("*", "'x' AS row_key")
    kept = stored(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)), "kept")
    texts = Counter(r.text for r in kept.collect())
    assert texts == Counter(clean[:24]) + Counter(clean[20:22])
    kept = stored(corpus_pipeline.drop_exact_copies(spark, kept, ""), "kept")
    assert Counter(r.text for r in kept.collect()) == Counter(clean[:24])
    kept = stored(corpus_pipeline.drop_near_copies(spark, kept, ""), "kept")
    assert Counter(r.text for r in kept.collect()) == Counter(clean[:24])
    mixed = Counter(r.text for r in corpus_pipeline.mix(spark, kept, "").collect())
    assert set(mixed) == set(clean[:24]) and sum(mixed.values()) == 36  # one and a half times the words
