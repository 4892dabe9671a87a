"""End-to-end jobs for the shop, each defined as a function of ``(spark, data_dir)``.

A plan reads the Parquet tables in ``data_dir``, runs the job with the shop's parameters and returns
the result. Streaming jobs process all available records and then stop. Plans that write output
return it by reading it back from the sink.

Plans that write also accept the ``root`` of a dedicated workspace. When rerun with the same root, a
streaming plan resumes from its checkpoint, and a batch plan overwrites its output or merges in new
data. By default, each run creates a new workspace under ``spark.checkpoint.dir``.
"""
