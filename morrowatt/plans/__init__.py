"""Pipeline jobs that read and write warehouse tables. Each can be safely interrupted and rerun."""
