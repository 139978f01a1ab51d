{{recipients}}
