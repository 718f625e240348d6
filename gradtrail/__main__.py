from gradtrail.cli import main

main()
