"""Column expressions (all JVM-side) used by the jobs: raw JSON access,
availability ratios, date and time parsing and class identity."""
