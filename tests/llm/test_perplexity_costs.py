"""Test the row, task and byte counts of trigram model training and scoring."""

import numpy as np
import pytest

from freightloom.llm import perplexity
from freightloom.llm.kneser_ney import (
    NUM_SECTIONS,
    HashedTokens,
    TrigramModel,
    get_sections_for_pass,
)
from tests.llm.corpus import create_df, generate_text
from tests.test_shuffle_costs import stages_run

TRAINING_TEXTS = [generate_text(seed, 1000) for seed in range(60)]


@pytest.fixture(scope="module")
def training(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("trigrams"))
    with stages_run(spark) as stages:
        model = TrigramModel.train(
            create_df(spark, list(enumerate(TRAINING_TEXTS))), model_dir
        )
    return model, stages


def test_training_avoids_one_spark_row_per_bigram(training):
    _, stages = training
    bigrams = {
        bigram
        for text in TRAINING_TEXTS
        for bigram in zip(text.split(), text.split()[1:])
    }
    num_records = sum(
        stage.shuffleWriteRecords() + stage.inputRecords() for stage in stages
    )
    assert 0 < num_records < 2 * len(bigrams)


def test_partition_count_scales_with_sections_read_per_pass(training):
    model, _ = training
    subset_df = model.packed(get_sections_for_pass(0, 8))
    full_df = model.packed()
    assert subset_df.rdd.getNumPartitions() <= full_df.rdd.getNumPartitions() // 8 + 1


def test_packed_requests_stay_compact_with_few_per_shard(training):
    model, _ = training
    tokens = HashedTokens([text.encode() for text in TRAINING_TEXTS[:5]])
    keys, contexts, text_keys = perplexity._ShardScorer(model).requests(
        tokens, range(NUM_SECTIONS)
    )
    shards = np.arange(len(keys)) % 50
    packed = perplexity._REQUEST_SHUFFLE_LAYOUT.pack(
        shards, key=keys, earlier=contexts, text_key=text_keys
    )
    assert packed.nbytes < 10 * len(keys)
