"""Domain jobs. Each module holds DataFrame functions and ``run_*`` entry points
taking ``(spark, data_dir)``, where ``data_dir`` holds the input tables."""
