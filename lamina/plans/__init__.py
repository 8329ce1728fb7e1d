"""Warehouse models. Each public function takes ``(spark, source_root, ...)``
where ``source_root`` is the folder holding the raw tables, and returns a lazy
DataFrame; nothing is collected to the driver."""
