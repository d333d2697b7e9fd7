"""DuckDB SQL reference implementations of three corpus queries, used to compute expected results in tests."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_dot_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5"""

REPEATED_WORD_RUNS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM runs))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def _five_word_shingles_sql(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, array_to_string(words[start + 1 : start + 5], ' ') AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table}),
         unnest(range(greatest(len(words) - 4, least(len(words), 1)))) AS starts(start)
    WHERE len(words) > 0"""


CONTAMINATED_DOCUMENTS = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_five_word_shingles_sql("benchmark", "item_id")})),
leaks AS (
    SELECT doc_id, count(*) / size AS containment
    FROM ({_five_word_shingles_sql("documents", "doc_id")}) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""
