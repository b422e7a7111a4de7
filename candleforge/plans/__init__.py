"""Jobs over a folder of landed tables: each function takes ``(spark, data_dir)``.

``data_dir`` holds the landed tables as ``<name>.parquet`` (bronze_klines,
kline_pages, markets, coin_pages, ws_frames, tick_topic).  Jobs that write
(lake, silver, streams) use a fresh folder under the session's
``spark.checkpoint.dir``.
"""
