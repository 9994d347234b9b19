"""Column names and fixed values shared by every layer."""

from __future__ import annotations

# The nine columns of a landing CSV file, in landing order.
LANDING_COLUMNS = (
    "enhanced_prompt",
    "enhanced_completion",
    "assunto",
    "completion",
    "nome_orgao",
    "prompt",
    "tipo_manifestacao",
    "prompt_safety_issues",
    "response_safety_issues",
)

TYPE = "tipo_manifestacao"
AGENCY = "nome_orgao"
SUBJECT = "assunto"
PROMPT = "prompt"
COMPLETION = "completion"
PROMPT_TAGS = "prompt_safety_issues"
RESPONSE_TAGS = "response_safety_issues"
PROMPT_TAGS_CLEAN = "prompt_safety_issues_clean"
RESPONSE_TAGS_CLEAN = "response_safety_issues_clean"
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
TRANSFORMED_AT = "_transformed_at"

# Columns of the raw layer, in layer order.
RAW_COLUMNS = LANDING_COLUMNS + (INGESTED_AT, SOURCE_FILE, PROMPT_TAGS_CLEAN, RESPONSE_TAGS_CLEAN)

# Columns of the trusted layer, in layer order: raw without the uncleaned tag lists.
TRUSTED_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in (PROMPT_TAGS, RESPONSE_TAGS)) + (
    TRANSFORMED_AT,
)

# Text columns whose whitespace is normalised in the trusted layer.
CLEANED_TEXT_COLUMNS = (SUBJECT, AGENCY, TYPE)

# Columns a full refresh needs in a landing file.
REQUIRED_FOR_REFRESH = (TYPE, AGENCY, SUBJECT, PROMPT_TAGS, RESPONSE_TAGS)

# Field values that a CSV reader with pandas defaults turns into a missing value: the empty
# field and these eighteen tokens, compared exactly (untrimmed, case-sensitive).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Label of the "all types" choice of the dashboard selector.
ALL_TYPES_OPTION = "Todos"

# The five case types the dashboard profiles agencies by, with output column suffixes.
CASE_TYPES = (
    ("Sugestão", "sugestao"),
    ("Denúncia", "denuncia"),
    ("Solicitação", "solicitacao"),
    ("Reclamação", "reclamacao"),
    ("Elogio", "elogio"),
)

# Names of the star tables, in the order they are written.
DIM_TYPE = "dim_tipo"
DIM_AGENCY = "dim_orgao"
DIM_SAFETY = "dim_safety"
DIM_TIME = "dim_tempo"
FACT = "fato_manifestacoes"
STAR_TABLES = (DIM_TYPE, DIM_AGENCY, DIM_SAFETY, DIM_TIME, FACT)

# Text form of load and transform instants: ISO 8601, microseconds, UTC offset.
INSTANT_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
