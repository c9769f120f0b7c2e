"""The jobs: functions of (Spark session, folder of Parquet tables) returning a lazy DataFrame."""
