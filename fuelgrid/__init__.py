"""fuelgrid: Spark jobs that turn raw fuel-market registry exports into a checked
dimensional model and answer questions about stations, brands and storage.

Layout:
    functions/  column expressions for cleaning and formatting values
    sources/    readers for the raw exports and writers for the tables
    operators/  generic DataFrame operators (latest row per key, shares, graphs, ...)
    plans/      the extract, model, analytics and quality jobs of the fuel model
    streaming/  Structured Streaming versions of the snapshot jobs
"""

__version__ = "0.1.0"
