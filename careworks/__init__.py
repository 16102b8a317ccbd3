"""careworks: a clinical records warehouse on Spark DataFrames.

Raw change-log feeds (patients, visits, diagnoses, medications, lab results,
bills and insurance policies) are cleaned and deduplicated incrementally,
kept as type-2 history, modelled as a star schema and summarised into
analytics marts, with data-quality reports, column masking and row filtering.

Layout:
    functions/  column-level helpers (cleansing, surrogate keys, masks, rounding)
    sources/    feed schemas, feed readers, landing-file parsers, table store
    operators/  table-level building blocks (change capture, history, ordered lag,
                quality checks, access control)
    plans/      the warehouse layers built from those blocks
    streaming/  Structured Streaming ingestion and incremental staging
    jobs        one entry point per published table or report
"""

AS_OF = "2026-01-01 00:00:00"
