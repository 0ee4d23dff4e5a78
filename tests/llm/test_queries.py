"""Tests the output schema and row count of each corpus query on dirty and empty tables. All rows are synthetic."""

import math

import pytest

import corpus_pipeline
from duecast.llm import queries
from duecast.sources.metadata import create_small_df
from tests.llm.samples import make_junk_text, prose, write_lake

EXPECTED_LEADING_COLUMNS = {
    queries.toxicity_grades: "doc_id:bigint,expected_severity:double,grade:int",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.chat_perspectives: "conv_id:bigint,part:bigint,perspective:string,text:string",
    queries.page_licenses: "page_id:bigint,path:string,license:string,similarity:double,origin:string",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean",
    queries.filter_interactions: "part:string,filter_order:string,step:int,kept:bigint,removed:bigint,redundant:bigint",
    queries.importance_sample: "doc_id:bigint,n_features:bigint,weight:bigint,score:bigint,rank:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    corpus_pipeline.run: "doc_id:bigint,text:string,lang:string,source:string",
}
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}
CONFLICTING_COLUMN_NAMES = "held_out score size count label key digest grade rank target fingerprint leaks matches n_bytes".split()
CONFLICTING_COLUMN_NAMES += "part step word marks good weight n_words place host path rule verdict trust".split()
TEXTS = [
    None,
    "",
    " \n",
    "\0",
    "42",
    "🙂",
    "中文",
    *[prose(1)] * 2,
    make_junk_text(2),
    prose(3, 30_000),
    *map(prose, range(4, 20)),
]


@pytest.fixture(scope="module", params=["untidy", "empty"])
def lake_and_size(request, spark, tmp_path_factory):
    docs = [
        (n - 3 or None, text, [None, "aa"][n % 2], [None, "", "s"][n % 3])
        for n, text in enumerate(TEXTS)
    ]
    tables = {
        "documents": docs + docs[-1:],
        "labels": [(n or None, [None, 1, 1][n % 3], n % 2) for n in range(20)] * 2,
        "benchmark": [(None, None), (1, ""), (2, prose(4)), (2, prose(4))],
        "embeddings": [(0, [1.0]), (50, None), (None, [2.0]), (1, [math.nan]), (2, [])],
        "conversations": [(None,) * 4, *[(1, 0, "user", "")] * 2],
        "pages": [
            (doc_id, source and f"http://{source}.org/", text)
            for doc_id, text, _, source in docs + docs[-1:]
        ],
    }
    extra_columns = [f"'x' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    is_empty = request.param == "empty"
    dfs = {
        name: create_small_df(
            spark, [] if is_empty else rows, SCHEMAS[name]
        ).selectExpr("*", *extra_columns)
        for name, rows in tables.items()
    }
    return write_lake(tmp_path_factory.mktemp(request.param), **dfs), (
        0 if is_empty else len(docs) + 1
    )


@pytest.mark.parametrize(
    "query", EXPECTED_LEADING_COLUMNS, ids=lambda query: query.__name__
)
def test_query_returns_expected_schema_and_row_count(spark, lake_and_size, query):
    lake, n_documents = lake_and_size
    result_df = query(spark, lake)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_LEADING_COLUMNS[query]}"
    )
    n_rows = result_df.toArrow().num_rows
    if query in (
        queries.nearest_vectors,
        queries.chat_perspectives,
        corpus_pipeline.run,
    ):
        assert bool(n_rows) == bool(n_documents)
    elif query is queries.filter_interactions:
        first_steps = result_df.filter("filter_order = 'ABCDE' AND step = 1").collect()
        assert sum(row.kept + row.removed for row in first_steps) == n_documents
    elif query is queries.page_licenses:
        assert n_rows == spark.read.parquet(f"{lake}/pages.parquet").distinct().count()
    else:
        assert n_rows == n_documents
