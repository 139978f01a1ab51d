{{load_curated_awards_rows}}
