from collections import Counter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from depotflow.llm.tokenizing import default_tokenizer_path
from depotflow.session import materialize, new_run_folder
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(500, 60)
    rows = [
        (n, generate_text(n, 200), "abc"[n % 3]) for n in range(60)
    ] + make_edge_case_documents()
    rows += [
        (100, generate_text(100, 80).replace(" ", "%%% "), "a"),
        (101, generate_text(1, 200), "a"),
        (102, replace_random_words(generate_text(2, 200), 1, 2), "a"),
        (103, f"{generate_text(103, 90)} alpha {passage}", "a"),
        (104, f"{generate_text(104, 90)} beta {passage} gamma", "a"),
    ]
    outputs = [with_conflicting_columns(table(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])
    _, filtered, deduplicated, trimmed, mixed, packed = (
        docs.collect() for docs in outputs
    )

    clean_ids = [*range(60), 103, 104, 906, 908, 909, 909, None, -5]
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_ids, 101, 102, 908]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(clean_ids)
    assert [row[:2] for row in set(trimmed) - set(deduplicated)] == [
        (104, f"{generate_text(104, 90)} beta gamma")
    ]
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 3
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter(
        token_id for row in mixed for token_id in [*tokenizer.encode(row.text).ids, 0]
    )
    assert (
        Counter(np.frombuffer(b"".join(row.ids for row in packed), "<u4").tolist())
        == expected
    )


def test_empty_corpus_returns_no_rows_and_leaves_few_intermediate_dirs(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    scratch_dir = Path(new_run_folder(spark, "step").removeprefix("file:")).parent
    existing_dirs = set(scratch_dir.glob("step-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(scratch_dir.glob("step-*")) - existing_dirs) < 10
