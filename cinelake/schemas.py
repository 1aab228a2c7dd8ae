"""Declared schemas of the lake's datasets and the model's column names.

Landed JSON is always parsed with these schemas, never inferred: an empty
array would otherwise be inferred as ``array<string>`` and a response per
inference job would cost a full pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

GENRE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("origin_country", T.StringType()),
])

CAST_MEMBER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("character", T.StringType()),
    T.StructField("order", T.LongType()),
])

CREW_MEMBER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("job", T.StringType()),
])

# One stored details document per film.
DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.LongType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genres", T.ArrayType(GENRE)),
    T.StructField("production_companies", T.ArrayType(COMPANY)),
])

DETAILS_COLUMNS = [f.name for f in DETAILS.fields]

# One cast-and-crew document per film.
CREDITS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cast", T.ArrayType(CAST_MEMBER)),
    T.StructField("crew", T.ArrayType(CREW_MEMBER)),
])

# An entry of a catalogue listing page.
LISTING_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
])

# A catalogue listing page: an envelope around the results array.
CATALOG_PAGE = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("total_pages", T.LongType()),
    T.StructField("total_results", T.LongType()),
    T.StructField("results", T.ArrayType(LISTING_ENTRY)),
])

# The provider dimension as stored.
PROVIDERS = T.StructType([
    T.StructField("id_streaming", T.StringType()),
    T.StructField("nome_streaming", T.StringType()),
    T.StructField("valor_streaming", T.DoubleType()),
])

# The listing as a plain headerless CSV read returns it.
LISTING_RAW = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(3)])

# The award nominations file as a plain headerless CSV read returns it.
AWARDS_RAW = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(7)])

# The typed listing recovered from the CSV.
LISTING_TYPED = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("provider_id", T.StringType()),
])

# The model renames details columns to Portuguese names.  These are the
# model's published column names.
DETAILS_RENAMES = {
    "id": "id_filme",
    "original_title": "nome_filme",
    "overview": "sinopse",
    "budget": "orcamento",
    "revenue": "receita",
    "popularity": "popularidade",
    "release_date": "data_lancamento",
    "runtime": "duracao",
    "vote_average": "nota",
}

# Column order of the cleaned details table.
DETAILS_CLEAN_COLUMNS = [
    "id_filme", "nome_filme", "imdb_id", "original_language", "sinopse", "orcamento",
    "receita", "popularidade", "data_lancamento", "duracao", "nota", "vote_count",
    "genres", "production_companies",
]

# Column order of the published film dimension.
FILM_DIMENSION_COLUMNS = [
    "id_filme", "nome_filme", "imdb_id", "sinopse", "orcamento", "receita", "popularidade",
    "data_lancamento", "duracao", "nota", "original_language", "vote_count", "estudio",
    "protagonista", "diretor", "qtd_oscar",
]

FILM_DIMENSION = T.StructType([
    T.StructField("id_filme", T.LongType()),
    T.StructField("nome_filme", T.StringType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("sinopse", T.StringType()),
    T.StructField("orcamento", T.LongType()),
    T.StructField("receita", T.LongType()),
    T.StructField("popularidade", T.DoubleType()),
    T.StructField("data_lancamento", T.StringType()),
    T.StructField("duracao", T.LongType()),
    T.StructField("nota", T.DoubleType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("estudio", T.StringType()),
    T.StructField("protagonista", T.StringType()),
    T.StructField("diretor", T.StringType()),
    T.StructField("qtd_oscar", T.LongType()),
])
