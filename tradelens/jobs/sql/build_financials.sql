{{financials}}
