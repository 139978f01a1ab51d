{{dictionary}}
