-- uses: executive_summary
SELECT unnest([1, 2, 3]) AS priority,
       unnest([
           format('Reallocate budget from {} to {}.', worst_channel, best_channel),
           format('Pause {} flagged campaigns immediately.', underperf_n),
           format('Scale {} campaigns.', best_type)
       ]) AS headline,
       unnest([
           format('{} delivers highest ROAS consistently.', best_channel),
           format('Estimated spend recovery: ${:,.0f}', total_waste::DOUBLE),
           'Increase budget by 20%.'
       ]) AS detail
FROM executive_summary
