{{lineage}}
