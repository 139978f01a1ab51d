{{alignment}}
