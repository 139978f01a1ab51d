{{load_curated_scenarios_rows}}
