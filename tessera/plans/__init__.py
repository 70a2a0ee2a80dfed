"""Jobs: each public function takes ``(spark, source_dir)`` or explicit paths and
returns a DataFrame; the job modules group them by subject."""
