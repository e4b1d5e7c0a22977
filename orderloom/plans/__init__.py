"""End-to-end pipelines: warehouse loads, mart builds and warehouse exports."""
