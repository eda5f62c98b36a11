"""Explicit schemas for all records and tables. Schema inference is never used.

Timestamps are timezone-naive and represent UTC. Money is in euros; rates and yields are in percent.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating `schemas` and appending the named `fields`."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def only(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


LISTING = build_schema(
    id=STRING,
    timestamp=STRING,
    batch_date=STRING,
    code_insee=STRING,
    ville=STRING,
    surface=INT,
    nb_pieces=INT,
    price=DOUBLE,
    dpe=STRING,
    description=STRING,
)
HAZARDS = build_schema(
    risque_inondation=BOOLEAN, risque_industriel=BOOLEAN, risque_sismique=INT
)
HAZARD_DEFAULTS = {
    "risque_inondation": False,
    "risque_industriel": False,
    "risque_sismique": 0,
}
RISK = build_schema(build_schema(code_insee=STRING), HAZARDS)
RATE = build_schema(
    date_valeur=DATE,
    taux_euribor_3m=DOUBLE,
    taux_nominal_20ans=DOUBLE,
    taux_usure=DOUBLE,
)
INVESTMENT_METRICS = build_schema(
    mensualite=DOUBLE,
    loyer_estime=DOUBLE,
    cashflow=DOUBLE,
    rentabilite_brute=DOUBLE,
    score_investissement=DOUBLE,
)
ENRICHED = build_schema(LISTING, HAZARDS, INVESTMENT_METRICS, risques_complets=BOOLEAN)
RESULT = build_schema(ENRICHED, spark_processed_at=TimestampType())
INGESTION_METADATA = build_schema(seq=LONG, run_ts=TIMESTAMP_NTZ)
MESSAGE_POSITION = build_schema(topic=STRING, msg_partition=INT, msg_offset=LONG)
MESSAGE = build_schema(
    MESSAGE_POSITION, sent_at=TIMESTAMP_NTZ, msg_key=BINARY, msg_value=BINARY
)

TABLES = {
    "listings": build_schema(INGESTION_METADATA, LISTING),
    "risk_feed": build_schema(INGESTION_METADATA, RISK),
    "rate_feed": build_schema(INGESTION_METADATA, RATE),
    "risk_responses": build_schema(
        response_id=LONG,
        run_ts=TIMESTAMP_NTZ,
        code_insee=STRING,
        status=INT,
        body=STRING,
    ),
    "rate_pages": build_schema(
        page_id=LONG, run_ts=TIMESTAMP_NTZ, status=INT, html=STRING
    ),
    "topic_messages": MESSAGE,
    "batch_lines": build_schema(
        line_id=LONG, batch_id=STRING, file_name=STRING, line_text=STRING
    ),
    "fact_listings": build_schema(
        listing_id=STRING,
        code_insee=STRING,
        property_id=STRING,
        prix_acquisition=DOUBLE,
        loyer_estime=DOUBLE,
        rentabilite_brute=DOUBLE,
        cashflow=DOUBLE,
        score_investissement=DOUBLE,
        date_creation=TIMESTAMP_NTZ,
        metadata=STRING,
    ),
    "dim_properties": build_schema(
        property_id=STRING,
        type_bien=STRING,
        surface=DOUBLE,
        nb_pieces=INT,
        dpe_class=STRING,
        annee_construction=INT,
    ),
    "dim_location": build_schema(
        code_insee=STRING,
        ville=STRING,
        code_postal=STRING,
        departement=STRING,
        zone_tendu=BOOLEAN,
    ),
    "ref_georisques": RISK,
    "ref_taux": build_schema(
        id=LONG, date_valeur=DATE, taux_interet_moyen=DOUBLE, taux_usure=DOUBLE
    ),
    "agg_market_trends": build_schema(
        ville=STRING, date_jour=DATE, prix_m2_moyen=DOUBLE, nb_annonces=INT
    ),
}

FACT_MEASURES = (
    "prix_acquisition",
    "loyer_estime",
    "rentabilite_brute",
    "cashflow",
    "score_investissement",
)
LOADED_FACT = only(
    TABLES["fact_listings"], "listing_id", "code_insee", *FACT_MEASURES, "date_creation"
)
