"""tessera: Spark-native jobs for preparing and evaluating machine-learning data.

The package turns raw rating, instruction-corpus, model-reply, spell-card and
experiment-run tables into cleaned snapshots, profiles, splits, recommendations,
prompt and token datasets, and quality reports.  Every job is a plain function
from DataFrames (or a session and a folder of Parquet tables) to a DataFrame, so
Catalyst plans the whole job and nothing table-sized passes through the driver.

Layout:
    sources/    reading and writing tables: Parquet, CSV, JDBC, catalog
    functions/  column expressions shared by the operators (text, JSON, stemming)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a folder of tables, one per named query
    streaming/  incremental upsert of arriving ratings
"""

__version__ = "0.1.0"
