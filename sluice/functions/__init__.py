"""Column expressions shared by batch and streaming jobs. All are built-in
Spark functions, so they run inside whole-stage code generation."""
