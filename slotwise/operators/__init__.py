"""Table-level jobs over DataFrames: normalisation, page layouts, the merge,
reports, occupancy and revenue, trajectories and lead times, quality audits."""
